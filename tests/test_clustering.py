"""Tests that clustering matches Spark ML's k-means and runs with limited driver memory."""

import random
import subprocess
import sys
from pathlib import Path

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF

from tests.support import rows_of
from trendlens.models.clustering import cluster_bags

LOW_MEMORY_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from trendlens.models.clustering import cluster_bags

settings = {
    "spark.driver.memory": "512m",
    "spark.checkpoint.dir": sys.argv[1],
    "spark.sql.shuffle.partitions": "2",
    "spark.ui.enabled": "false",
}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
bags = spark.range(3000).selectExpr("id", "array(string(id % 1000), 'word') AS words")
found = cluster_bags(bags, 60, 1_000_000)
counts = ["count(*)", "count(DISTINCT cluster)", "count(DISTINCT id % 1000, cluster)"]
print(*found.selectExpr(*counts).first())
"""


def test_clusters_large_vocabulary_with_limited_memory(tmp_path):
    process = subprocess.run(
        [sys.executable, "-c", LOW_MEMORY_SCRIPT, str(tmp_path / "shared folder")],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.stdout.split()[-3:] == ["3000", "60", "1000"], process.stderr


def test_stored_centroids_reproduce_spark_kmeans_clusters(spark):
    rng = random.Random(4)
    rows = [
        (n, [str(n % 5 * 9 + rng.randrange(30)) for _ in range(6)]) for n in range(300)
    ]
    with_empty_bag_df = spark.createDataFrame(
        [*rows, (-1, [])], "id bigint, words array<string>"
    )
    bags_df = with_empty_bag_df.filter("id >= 0").coalesce(1)
    hashing_tf = HashingTF(numFeatures=1024, inputCol="words", outputCol="counts")
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(with_empty_bag_df)
    )
    features_df = idf_model.transform(hashing_tf.transform(bags_df))
    model = KMeans(k=7, distanceMeasure="cosine", maxIter=10, seed=0).fit(features_df)
    expected = rows_of(model.transform(features_df), "id", "prediction")
    assert rows_of(cluster_bags(bags_df, 7, 66)) == expected
