"""State of Python workers after tasks, and workers without this package.  All rows are made up for the tests."""

import gc
import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from tidelake.llm import byte_bpe

BARE = """
import json, os, sys, tempfile
sys.path.insert(0, sys.argv[1])  # the driver alone finds the package
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidelake-tests-")).getOrCreate())

@F.udf("boolean")
def finds_package(_):
    import importlib.util
    return importlib.util.find_spec("tidelake") is not None

import numpy as np
from tidelake.llm import byte_bpe, conversation_repair, line_quality, token_alignment, token_counts, toxicity
docs = spark.createDataFrame([(1, "an idiot spoke"), (2, "a kind word"), (3, None)], "doc_id long, text string")
model = toxicity.train(["an idiot", "kind"] * 20, np.array([1, 0] * 20))
turns = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
field = (np.zeros(line_quality.RANGES * len(line_quality.CUTS)), [[0.0, 0.0], [0.0, 0.0]])
print(json.dumps([docs.select(finds_package("text")).first()[0], *[df.count() for df in (
    byte_bpe.encode_documents(docs).where("n_tokens >= 0"), token_counts.count_tokens(docs).where("n_tokens >= 0"),
    docs.where(toxicity.score_column(spark, F.col("text"), model) >= 0), line_quality.judge_documents(docs, field).where("quality.n_words >= 0"),
    docs.where(token_alignment.align_column(spark, F.col("text"))[0]["n_a"] >= 0),
    conversation_repair.conversation_digests(conversation_repair.repair(turns)))]]))
"""


def test_garbage_collection_is_on_after_encoding(spark):
    docs = spark.range(4).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text")).repartition(4)

    @F.udf("boolean")
    def collects(_):
        return gc.isenabled()

    for _ in range(2):
        assert byte_bpe.encode_documents(docs).where("n_tokens > 0").count() == 4
        assert docs.where(~collects("text")).count() == 0


def test_operators_run_where_workers_lack_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", BARE, root], cwd=tmp_path, env=plain, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert json.loads(done.stdout.splitlines()[-1]) == [False, 3, 3, 3, 3, 3, 1]
