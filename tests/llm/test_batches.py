"""How many bytes of text Spark hands to Python at once."""

import pyarrow as pa

from lophoc.llm.common import written

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    before = spark.conf.get(LIMIT)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('some text ', 1000) AS text")
    found = written(texts.mapInArrow(sizes, "n bigint, size bigint"), "batch-sizes").collect()
    assert sum(r["n"] for r in found) == 3000 and max(r["size"] for r in found) < 6_000_000
    assert spark.conf.get(LIMIT) == before
