"""Quality reports checked against brute-force pandas computations over the same tables."""

import os
import re

import pandas as pd
import pytest

from lakeforge.functions.names import clean_name
from lakeforge.plans import pay, quality, records


def table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def to_float(text):
    if text is None:
        return None
    try:
        return float(text.replace(",", ".").strip())
    except ValueError:
        return None


def to_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def test_column_null_profile(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    got = {r.column_name: (r.position, r.nulls, r.blanks) for r in quality.column_null_profile(spark, tables_dir).collect()}
    for i, c in enumerate(raw.columns, start=1):
        col = raw[c]
        nulls = int(col.isna().sum())
        blanks = int(col.dropna().map(lambda v: isinstance(v, str) and v.strip() == "").sum()) if col.dtype == object else 0
        assert got[c] == (i, nulls, blanks), c


def test_pay_parse_failure_report(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    got = {r.column_name: (r.present, r.parsed, r.failed, r.zero) for r in pay.pay_parse_failure_report(spark, tables_dir).collect()}
    pay_cols = [c for c in raw.columns if c.startswith("vl_")]
    assert sorted(got) == sorted(pay_cols)
    for c in pay_cols:
        values = [to_float(v) for v in raw[c]]
        present = int(raw[c].notna().sum())
        parsed = sum(v is not None for v in values)
        assert got[c] == (present, parsed, present - parsed, sum(v == 0 for v in values)), c


def test_dedupe_landing_copies(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    content = [c for c in raw.columns if c not in ("source_file", "line_no")]
    want = raw[content].fillna("\0").groupby(content, dropna=False).size()
    got = records.dedupe_landing_copies(spark, tables_dir)
    rows = got.collect()
    assert len(rows) == len(want)
    assert sum(r.copies for r in rows) == len(raw)
    assert sorted(r.copies for r in rows) == sorted(want.tolist())


def test_preview_rows(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    got = records.preview_rows(spark, tables_dir).collect()
    assert [r.id_vinculo for r in got] == sorted(raw["id_vinculo"])[:20]


def test_file_quality_scorecard(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    towns = set(table(tables_dir, "municipalities")["municipality_code"])
    reasons = set(table(tables_dir, "termination_reasons")["reason_code"])
    pay_cols = [c for c in raw.columns if c.startswith("vl_")]
    got = {r.source_file: tuple(r)[1:] for r in quality.file_quality_scorecard(spark, tables_dir).collect()}
    for source, g in raw.groupby("source_file"):
        failed = 0
        for r in g.itertuples(index=False):
            d = r._asdict()
            failed += sum(d[c] is not None and to_int(d[c]) is None for c in ("municipio", "motivo_desligamento"))
            m = d["mes_desligamento"]
            failed += m is not None and m != "{ñ cls}" and not re.fullmatch(r"\s*\d+(\.\d+)?\s*", m)
            failed += sum(d[c] is not None and to_float(d[c]) is None for c in pay_cols)
        muni = [to_int(v) for v in g["municipio"]]
        reason = [to_int(v) for v in g["motivo_desligamento"]]
        want = (
            len(g),
            len(g) - g["line_no"].nunique(),
            failed,
            int(sum(m is not None and m not in towns for m in muni)),
            int(sum(x is not None and x not in reasons for x in reason)),
            int(sum(x is None for x in reason)),
        )
        assert got[source] == want, source


def test_header_name_map_and_drift(spark, tables_dir):
    files = table(tables_dir, "landing_files")
    data = files[files["kind"] == "data"]
    names = {n for h in data["header_line"].dropna() for n in h.split(";")}
    got = {r.raw_name: (r.clean_name, r.clean_name_uncollapsed) for r in quality.header_name_map(spark, tables_dir).collect()}
    assert got == {n: (clean_name(n, "once"), clean_name(n, "none")) for n in names}

    sample = data[data["file_name"].str.match(r"^emp_norte_.*\.txt\.gz$")].sort_values("file_path").iloc[0]
    ref = sample["header_line"].split(";")
    drift = {r.file_path: (r.same_text, r.same_names, r.differing_fields)
             for r in quality.header_drift_report(spark, tables_dir).collect()}
    for row in data.itertuples():
        if row.header_line is None:
            assert drift[row.file_path] == (False, False, None)
            continue
        mine = row.header_line.split(";")
        differing = sum(a != b for a, b in zip(mine, ref)) + abs(len(mine) - len(ref))
        same_names = [clean_name(x) for x in mine] == [clean_name(x) for x in ref]
        assert drift[row.file_path] == (row.header_line == sample["header_line"], same_names, differing)
