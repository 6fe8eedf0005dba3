"""Where stored state goes, and when stored marts are reused."""

import tempfile

from vitrine.sources.checkpoints import checkpoint_folder
from vitrine.sources.tables import TableStore, lake_fingerprint


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)


def test_checkpoint_folder_prefers_the_session_setting():
    assert checkpoint_folder(_Session({"spark.checkpoint.dir": "hdfs:///ck/", "spark.sql.warehouse.dir": "x"})) == "hdfs:///ck"
    assert checkpoint_folder(_Session({"spark.sql.warehouse.dir": "s3a://wh"})) == "s3a://wh/_vitrine_checkpoints"


def test_warehouse_key_follows_the_lake_files(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    spark.createDataFrame([(1,)], "id_venda long").write.parquet(f"{lake}/vendas.parquet")
    first = lake_fingerprint(spark, lake)
    assert lake_fingerprint(spark, lake) == first
    spark.createDataFrame([(2,)], "id_venda long").write.mode("overwrite").parquet(f"{lake}/vendas.parquet")
    assert lake_fingerprint(spark, lake) != first
    assert TableStore.for_lake(spark, lake).root.startswith(spark.conf.get("spark.vitrine.warehouse.dir"))
