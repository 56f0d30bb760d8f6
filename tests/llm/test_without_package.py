"""Jobs run on workers that can't import the package, and a zipped package has all its files."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

import sweeplab

ROOT = os.path.dirname(os.path.dirname(sweeplab.__file__))

JOBS = """
import sys
sys.path.insert(0, sys.argv[1])  # of this process alone
from pyspark.sql import SparkSession
from sweeplab.llm import kneser_ney, merkle, near_vectors, page_text, piece_lattice, spelling
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
def importable(rows):
    import importlib.util
    return [importlib.util.find_spec("sweeplab") is not None]
assert spark.sparkContext.parallelize([0], 1).mapPartitions(importable).collect() == [False]
docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
assert piece_lattice.encode(docs, sys.argv[2]).count() == 2
assert kneser_ney.score_documents(docs, docs.doc_id > 0).count() == 2
vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<double>")
assert [r["n_links"] for r in near_vectors.near_vectors(vectors).collect()] == [1, 1]
pages = spark.createDataFrame([("http://h/", "<p>text")], "url string, html string")
assert page_text.with_main_text(pages).head()["text"] == "text"
words = spark.createDataFrame([("letters", 30), ("lettes", 2)], "word string, n long")
assert spelling.spelling_variants(words).where("form = 'letters'").count() == 1
rows = spark.createDataFrame([(1, "s", "en", 1, "t")], "doc_id long, source string, lang string, n_chars int, text string")
assert merkle.audit(rows, {}).head()["verified"]
print("all jobs ran")
"""


def run(code: str, folder: str, *arguments: str) -> str:
    env = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    done = subprocess.run([sys.executable, "-c", code, *arguments], cwd=folder, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout


def test_workers_need_no_installed_package(scratch_dir):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert "all jobs ran" in run(JOBS, scratch_dir, ROOT, model)


def test_zipped_package_knows_all_licences(scratch_dir):
    package = shutil.make_archive(os.path.join(scratch_dir, "library"), "zip", ROOT, "sweeplab")
    code = "import sys; sys.path.insert(0, sys.argv[1]); from sweeplab.llm import licences; print(len(licences.FULL_TEXTS))"
    from sweeplab.llm import licences
    assert run(code, scratch_dir, package).strip() == str(len(licences.FULL_TEXTS)) and len(licences.FULL_TEXTS) > 2
