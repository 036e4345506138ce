from pathlib import Path

from starloom.llm.__main__ import main
from tests.llm.support import read_document_texts


def test_writes_report_and_cleans_up_scratch_tables(spark, corpus_dir, tmp_path):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(scratch_dir.glob("*/"))
    main(["sequence_packing", corpus_dir, "--output", str(tmp_path)])
    packed_ids = {row.doc_id for row in spark.read.parquet(str(tmp_path)).collect()}
    assert packed_ids == read_document_texts(corpus_dir).keys()
    assert set(scratch_dir.glob("*/")) == dirs_before
