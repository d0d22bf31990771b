"""The history of records against a plain replay of landings and corrections; all records here are made up."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.plans import history, records

START = datetime(2021, 1, 1)
RAW = "id_vinculo long, source_file string, line_no long, " + ", ".join(f"{c} string" for c in records.RECORD_TEXT)
FIELDS = {"motivo_desligamento": "Motivo Desligamento", "municipio": " MUNICIPIO ", "vl_remun_media_nom": "Vl Remun Média Nom"}


def number(text):
    return None if text is None else float(text.replace(",", ".")) if "," in text else int(text)


def published(row, fixes):
    """What publishing gives for one declaration and the winning corrections."""
    text = {**dict(zip(records.RECORD_TEXT, row)), **fixes}
    uf = None if text["municipio"] is None else int(text["municipio"][:2])
    return (number(text["motivo_desligamento"]), number(text["mes_desligamento"]), number(text["municipio"]), uf,
            number(text["vl_remun_dezembro_nom"]), number(text["vl_remun_media_nom"]))


def test_history_replays_landings_and_corrections(spark):
    rng = np.random.default_rng(8)
    files = {f"f{i}": START + timedelta(days=int(i) // 2) for i in range(8)}  # pairs of files land together
    landed = [(int(rng.integers(0, 40)), f"f{rng.integers(0, 10)}", int(line),
               str(rng.choice(["350001", "110002"])), str(rng.integers(0, 3)), str(rng.integers(1, 3)), "10,5",
               str(rng.choice(["1,5", "2,5"]))) for line in range(150)]
    landed += landed[:20]
    fixes = [(i, int(rng.integers(0, 45)), str(rng.choice(list(FIELDS))), START + timedelta(hours=12 * int(rng.integers(-4, 12))))
             for i in range(150)]
    values = {"motivo_desligamento": ["7", None], "municipio": ["350001", "230003"], "vl_remun_media_nom": ["1,5", "9,5"]}
    fixes = [(i, record, column, values[column][i % 2], at) for i, record, column, at in fixes]

    def state(record, now):
        known = [(files.get(f, datetime.min), line, row) for r, f, line, *row in landed if r == record]
        known = [k for k in known if k[0] <= now]
        wins = {}
        for i, r, column, value, at in sorted(fixes, key=lambda c: (c[4], c[0])):
            if r == record and at <= now:
                wins[column] = value
        return published(max(known)[2], wins) if known else None

    want = set()
    for record in range(40):
        moments = [datetime.min, *sorted({*files.values(), *(c[4] for c in fixes)})]
        versions = []
        for now in moments:
            found = state(record, now)
            if found and (not versions or versions[-1][1] != found):
                versions.append((now, found))
        for (now, found), (later, _) in zip(versions, [*versions[1:], (None, None)]):
            want.add((record, None if now == datetime.min else now, later, *found))

    corrections = spark.createDataFrame(
        [(i, r, FIELDS[c], v, at) for i, r, c, v, at in fixes + fixes[:9]],
        "correction_id long, record_id long, column_name string, new_value string, submitted_at timestamp")
    got = history.record_versions(spark.createDataFrame(landed, RAW),
                                  spark.createDataFrame(list(files.items()), "file_path string, landed_at timestamp"), corrections)
    got = [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row) for row in got.collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_current_versions_are_the_published_records(spark, dataset):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such tables")
    versions = history.record_history(spark, tables_dir)
    current = versions.where("valid_to IS NULL").select(*records.RECORD_VIEW)
    silver = records.publish_silver_records(spark, tables_dir).select(*records.RECORD_VIEW)
    assert current.exceptAll(silver).isEmpty() and silver.exceptAll(current).isEmpty()
    starts = versions.where("valid_from IS NOT NULL").select("id_vinculo", F.col("valid_from").alias("at"))
    ends = versions.where("valid_to IS NOT NULL").select("id_vinculo", F.col("valid_to").alias("at"))
    assert ends.exceptAll(starts).isEmpty()  # every end is the beginning of another version
