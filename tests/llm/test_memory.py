"""Steps leave little behind, in a process and on disk."""

import os

from haze.llm.bpe import known_pieces
from haze.llm.packing import read_tokenizer
from haze.llm.steps import saved


def test_encoder_is_built_once_a_process():
    spec = read_tokenizer(name="word_bpe_49k.json")
    assert known_pieces(spec) is known_pieces(spec)


def test_saved_steps_are_packed_tightly(spark):
    path = saved(spark.range(10), "packed").inputFiles()[0]
    assert os.path.basename(path).endswith(".zstd.parquet")
