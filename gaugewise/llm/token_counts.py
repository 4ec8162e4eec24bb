"""Token counts of whole texts without producing token ids for the texts.

A tokenizer that drops white space treats every word alone, so the pieces of
a text are the sum of the pieces of its words.  Each task builds the table of
distinct words of its texts, has the tokenizer count the pieces of each once,
and joins the counts to the words of every text.  Nothing is shuffled: a
table of word frequencies per text would be larger than the texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.text import numbered, slices, words

ship_by_value(__name__)

#: A task forgets its counted words beyond this many, which bounds its memory.
REMEMBERED_WORDS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _piece_counter(definition: bytes):
    """A function from words to their piece counts that asks the tokenizer once per distinct word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counted: dict[str, int] = {}

    def count(distinct: list[str]) -> np.ndarray:
        if len(counted) > REMEMBERED_WORDS:
            counted.clear()
        new = [w for w in distinct if w not in counted]
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            counted.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        return np.fromiter(map(counted.__getitem__, distinct), np.int64, len(distinct))

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add ``output``, the number of tokens of every text, to ``docs``.

    ``tokenizer_path`` is a file of the ``tokenizers`` library whose model
    drops white space, so that no token spans two words.  No begin, end or
    other special token is added; strings of special tokens inside a text are
    handled as the library does by default.  A null or empty text has 0
    tokens; an empty table gives an empty table; repeated rows stay repeated.
    A column of ``docs`` named like ``output`` is replaced.
    """
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    kept = docs.drop(output)
    schema = T.StructType([*kept.schema.fields, T.StructField(output, T.LongType())])

    def run(batches):
        count = _piece_counter(definition)
        for batch in slices(batches, text, 32 << 20):
            owner, every = words(batch.column(text))
            position, distinct = numbered(every)
            pieces = count(distinct.to_pylist())
            total = np.bincount(owner, weights=pieces[position], minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], names=[*batch.schema.names, output])

    return kept.mapInArrow(run, schema)


def token_report(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per document its bytes, its tokens, and whether it exceeds a context of ``limit`` tokens."""
    sized = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = count_tokens(sized, tokenizer_path)
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
