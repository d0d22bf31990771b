"""Working tables: what Python tasks hold at once."""

import pyarrow as pa
from pyspark.sql import functions as F

from lakeforge.llm.tables import BATCH_BYTES, saved


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(key)
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))  # 20 MB
    found = saved(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    assert sum(row.rows for row in found) == 2000
    assert max(row.bytes for row in found) < 1.1 * BATCH_BYTES
    assert spark.conf.get(key, None) is None  # the session is as it was

    spark.conf.set(key, 1_000_000)  # the session's own limit holds
    found = saved(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    spark.conf.unset(key)
    assert max(row.bytes for row in found) < 1_100_000
