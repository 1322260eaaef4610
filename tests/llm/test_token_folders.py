"""Folders without a scheme lie where Spark's default file system puts them."""

from __future__ import annotations

from kpiforge.llm.pieces import default_tokenizer
from kpiforge.llm.token_files import read_token_files, write_token_files


def test_a_folder_without_a_scheme(spark, tmp_path):
    docs = spark.createDataFrame([(2, "two words"), (1, None)], "doc_id long, text string")
    write_token_files(docs, default_tokenizer(), str(tmp_path / "tokens"))
    rows = [(r.doc_id, r.start, r.n_tokens) for r in read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()]
    assert rows == [(1, 0, 1), (2, 1, 3)]
    assert list((tmp_path / "tokens" / "sequences").iterdir())
