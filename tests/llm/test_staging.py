from pyspark.sql import functions as F

from policyflow.llm.staging import staged

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_nothing_shuffled_stays_behind(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    before, setting = files(), spark.conf.get(SETTING, None)
    kept = staged(spark.range(20_000).repartition(5, F.col("id") % 7), "shuffled")
    assert files() <= before
    assert spark.conf.get(SETTING, None) == setting
    assert kept.count() == 20_000
