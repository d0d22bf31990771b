"""Record-level jobs checked against brute-force pandas computations over the same tables."""

import math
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


def to_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def _none_first(row):
    return tuple((x is None, x) for x in row)


def winners(tables_dir):
    raw = table(tables_dir, "employment_raw")
    cols = [c for c in raw.columns if c not in ("source_file", "line_no")]
    corr = table(tables_dir, "employment_corrections").drop_duplicates("correction_id")
    corr["column"] = corr["column_name"].map(clean_name)
    corr = corr[corr["column"].isin(cols)]
    out = {}
    for (rid, col), g in corr.groupby(["record_id", "column"]):
        best = g.sort_values(["submitted_at", "correction_id"]).iloc[-1]
        out[(rid, col)] = (best.correction_id, best.new_value, len(g) - 1)
    return out


def test_corrections_latest_per_field(spark, tables_dir):
    want = winners(tables_dir)
    got = {(r.record_id, r.column): (r.correction_id, r.new_value, r.superseded)
           for r in records.corrections_latest_per_field(spark, tables_dir).collect()}
    assert got == want


def test_upsert_applies_winners(spark, tables_dir):
    want = winners(tables_dir)
    raw = table(tables_dir, "employment_raw")
    fixes = {}
    for (rid, col), (_, value, _) in want.items():
        fixes.setdefault(rid, {})[col] = value
    expected = []
    for row in raw.itertuples(index=False):
        rec = row._asdict()
        rec.update(fixes.get(rec["id_vinculo"], {}))
        muni = rec["municipio"]
        expected.append((rec["id_vinculo"], to_int(rec["motivo_desligamento"]), to_int(muni),
                         to_int(muni[:2]) if muni is not None else None, to_int(rec["idade"])))
    got = [(r.id_vinculo, r.motivo_desligamento, r.municipio, r.uf, r.idade)
           for r in records.upsert_late_corrections(spark, tables_dir).collect()]
    assert sorted(got, key=_none_first) == sorted(expected, key=_none_first)


def test_latest_declaration(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    files = table(tables_dir, "landing_files")[["file_path", "landed_at"]]
    m = raw.merge(files, left_on="source_file", right_on="file_path", how="left")
    m["landed"] = m["landed_at"].fillna(pd.Timestamp.min.tz_localize("UTC"))
    best = m.sort_values(["landed", "line_no"]).groupby("id_vinculo").tail(1)
    want = {r.id_vinculo: (to_int(r.motivo_desligamento), to_int(r.municipio)) for r in best.itertuples()}
    got = {r.id_vinculo: (r.motivo_desligamento, r.municipio)
           for r in records.latest_declaration_per_record(spark, tables_dir).collect()}
    assert got == want


def test_quarantine_lists_each_failing_field_once(spark, tables_dir):
    raw = table(tables_dir, "employment_raw").drop_duplicates(["source_file", "line_no"])
    pay_cols = [c for c in raw.columns if c.startswith("vl_")]
    want = set()
    for r in raw.itertuples(index=False):
        d = r._asdict()
        for c in ("municipio", "motivo_desligamento"):
            if d[c] is not None and to_int(d[c]) is None:
                want.add((d["source_file"], d["line_no"], c, d[c]))
        m = d["mes_desligamento"]
        if m is not None and m != "{ñ cls}" and not re.fullmatch(r"\s*\d+(\.\d+)?\s*", m):
            want.add((d["source_file"], d["line_no"], "mes_desligamento", m))
        for c in pay_cols:
            v = d[c]
            if v is None:
                continue
            try:
                float(v.replace(",", ".").strip())
            except ValueError:
                want.add((d["source_file"], d["line_no"], c, v))
    got = {tuple(r) for r in quality.quarantine_unparseable_fields(spark, tables_dir).collect()}
    assert got == want


def test_approximate_distinct_counts_within_bounds(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    r = records.approx_distinct_records(spark, tables_dir).first()
    exact = raw["id_vinculo"].nunique()
    assert r.rows == len(raw)
    assert abs(r.distinct_ids_estimate - exact) <= 0.02 * exact
    raw["uf"] = raw["municipio"].map(lambda t: to_int(t[:2]) if t is not None else None)
    raw["occ"] = raw["cbo_ocupacao_2002"].str.strip()
    exact_by_uf = raw.dropna(subset=["uf", "occ"]).groupby("uf")["occ"].nunique().to_dict()
    for row in records.approx_distinct_occupations_by_state(spark, tables_dir).collect():
        assert abs(row.distinct_occupations_estimate - exact_by_uf.get(row.uf, 0)) <= 0.05 * exact_by_uf.get(row.uf, 0)


def test_quantiles_are_data_values_with_ranks_in_bounds(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    raw["uf"] = raw["municipio"].map(lambda t: to_int(t[:2]) if t is not None else None)
    raw["pay"] = pd.to_numeric(raw["vl_remun_media_nom"].str.replace(",", ".").str.strip(), errors="coerce")
    kept = raw[raw["uf"].notna() & (raw["pay"] > 0)]
    for row in pay.pay_quantiles_by_state(spark, tables_dir).collect():
        values = sorted(kept[kept["uf"] == row.uf]["pay"])
        n = len(values)
        assert row.n == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (row.uf, q)


def test_correction_channel_profile_counts_each_correction_once(spark, tables_dir):
    corr = table(tables_dir, "employment_corrections")
    got = records.correction_channel_profile(spark, tables_dir).collect()
    assert sum(r.corrections for r in got) == corr["correction_id"].nunique()
    assert sum(r.resubmitted_copies for r in got) == len(corr) - corr["correction_id"].nunique()
    lost = corr["correction_id"].nunique() - len(winners(tables_dir))
    assert sum(r.superseded_or_unmatched for r in got) == lost


def test_publish_silver_records(spark, tables_dir):
    raw = table(tables_dir, "employment_raw")
    files = table(tables_dir, "landing_files")[["file_path", "landed_at"]]
    m = raw.merge(files, left_on="source_file", right_on="file_path", how="left")
    m["landed"] = m["landed_at"].fillna(pd.Timestamp.min.tz_localize("UTC"))
    latest = m.sort_values(["landed", "line_no"]).groupby("id_vinculo").tail(1)
    fixes = {}
    for (rid, col), (_, value, _) in winners(tables_dir).items():
        fixes.setdefault(rid, {})[col] = value
    want = {}
    for row in latest.itertuples(index=False):
        rec = row._asdict()
        rec.update(fixes.get(rec["id_vinculo"], {}))
        muni = rec["municipio"]
        want[rec["id_vinculo"]] = (to_int(rec["motivo_desligamento"]), to_int(muni),
                                   to_int(muni[:2]) if muni is not None else None)
    got = {r.id_vinculo: (r.motivo_desligamento, r.municipio, r.uf)
           for r in records.publish_silver_records(spark, tables_dir).collect()}
    assert got == want


def test_merge_and_publish_reruns_give_the_same_tables(spark, tables_dir, scratch):
    merged_dir, silver_dir = os.path.join(scratch, "merged"), os.path.join(scratch, "silver")
    first = sorted(map(tuple, records.upsert_late_corrections(spark, tables_dir, merged_dir).collect()), key=_none_first)
    second = sorted(map(tuple, records.upsert_late_corrections(spark, tables_dir, merged_dir).collect()), key=_none_first)
    assert first == second
    orphans = spark.read.parquet(os.path.join(merged_dir, "orphan_corrections")).count()
    assert orphans == records.orphan_corrections(spark, tables_dir).count()
    one = sorted(map(tuple, records.publish_silver_records(spark, tables_dir, silver_dir).collect()), key=_none_first)
    two = sorted(map(tuple, records.publish_silver_records(spark, tables_dir, silver_dir).collect()), key=_none_first)
    assert one == two
