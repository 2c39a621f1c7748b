"""JDBC round trip through embedded Derby."""

from __future__ import annotations

import os
import tempfile

from shopflow.sources.tables import append_jdbc, read_jdbc


def test_jdbc_round_trip(spark, sf001):
    root = tempfile.mkdtemp(prefix="derby-")
    db = os.path.join(root, "shop")
    # Keep the embedded database's log beside it rather than in the working directory.
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", os.path.join(root, "derby.log"))
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sales = spark.read.parquet(f"{sf001}/purchases.parquet").select("id", "state", "quantity", "total_amount")
    append_jdbc(sales, url, "SALES", props)
    back = read_jdbc(spark, url, "SALES", "ID", 0, 20000, 4, props)
    assert back.rdd.getNumPartitions() == 4
    back = back.toDF(*[c.lower() for c in back.columns])
    assert back.count() == sales.count()
    assert back.exceptAll(sales).count() == 0
    assert read_jdbc(spark, url, "SALES", properties=props).where("QUANTITY > 5").count() == sales.where("quantity > 5").count()
