"""Language identification by cross-parsing entropy.

Each language is modeled as a suffix automaton over a sample of its labeled text. Input is greedily
parsed into the longest phrases found in the sample. Each phrase costs the bits of a pointer into
that sample, which makes samples of different sizes comparable. The lowest-cost language is chosen.
"""

import math
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from quaybook.llm import suffix_automaton
from quaybook.llm.batches import SLICE_BYTES, make_text_udf
from quaybook.llm.corpus import bounded_sample, drop_null_doc_ids
from quaybook.llm.words import to_utf8_bytes, prefix_sums, make_tokenizer_table
from quaybook.operators.joins import join_few
from quaybook.sinks.scratch import staged

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 500
SAMPLE_BYTES = 64 << 10
MODEL_BYTES = 512 << 20
# Chunk size for vectorized parsing. Chunk boundaries penalize all languages equally.
CHUNK_BYTES = 256
# Bits to encode a phrase's length, in addition to its pointer.
LENGTH_BITS = 8

_LETTER = r"\p{L}"
_LETTERS = make_tokenizer_table(
    lambda byte: byte.isalpha() or not byte.isascii(), fold_case=True
)


class LanguageModel(NamedTuple):
    """A language's label, training sample size and suffix automaton transitions."""

    name: str
    sample_bytes: int
    moves: np.ndarray


def train_language_models(
    examples: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    model_bytes: int = MODEL_BYTES,
) -> list[LanguageModel]:
    """Build a suffix automaton for each ``lang`` in ``examples`` from the ``text`` column.

    Each language's sample is capped at ``sample_bytes``, taken evenly from at most
    ``sample_documents`` texts selected by hash. Examples are deduplicated, and those with no label
    or no letters are ignored. Raises ``ValueError`` if the total model size exceeds ``model_bytes``.
    """
    valid_df = examples.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_df = valid_df.withColumn("draw", xxhash64("text"))
    hashes = staged(valid_df.select("lang", "draw").distinct())
    sampled_hashes = staged(
        bounded_sample(hashes, sample_documents, col("draw"), ["lang"])
    )
    sample_df = join_few(
        valid_df, sampled_hashes, ["lang", "draw"], "left_semi"
    ).distinct()

    def build_model(texts: pa.Table) -> pa.Table:
        chunks = map(
            _split_into_chunks, _normalize_texts(texts.sort_by("draw")["text"])
        )
        interleaved = dict.fromkeys(
            filter(None, chain.from_iterable(zip_longest(*chunks)))
        )
        text = b" ".join(interleaved)[:sample_bytes]
        transitions = suffix_automaton.build_transitions(text).tobytes()
        return pa.table(
            {"lang": texts["lang"][:1], "size": [len(text)], "moves": [transitions]}
        )

    models_df = sample_df.groupBy("lang").applyInArrow(
        build_model, "lang string, size bigint, moves binary"
    )
    models_df = staged(models_df)
    if (models_df.agg(F.sum(octet_length("moves"))).first()[0] or 0) > model_bytes:
        raise ValueError(
            "The automata exceed model_bytes; use fewer labels or smaller samples"
        )
    return [
        LanguageModel(name, size, np.frombuffer(transitions, np.int32).reshape(-1, 3))
        for name, size, transitions in sorted(models_df.collect())
    ]


def identify_languages(documents: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` for each row.

    Predictions use only the text, ignoring case and ASCII digits and punctuation. The score is the
    top softmax probability, where each extra phrase makes a language ``e`` times less likely. Ties
    are broken by label in code point order. Null texts and texts with no letters get ``und`` with
    score 0 and null ``bits_per_byte``, as do all texts when ``models`` is empty.
    """
    df = drop_null_doc_ids(documents)
    if not models:
        defaults = [lit(UNDETERMINED), lit(0.0), lit(None).cast("double")]
        return df.select("doc_id", *defaults).toDF(
            "doc_id", "lang_pred", "score", "bits_per_byte"
        )
    return df.select("doc_id", inline(array(_predict_language(df, models))))


def _predict_language(df: DataFrame, models: list[LanguageModel]) -> Column:
    # Remap bytes to a compact alphabet to keep the parsing tables small. Unseen bytes map to 1.
    alphabet = np.unique(np.concatenate([model.moves[:, 1] for model in models]))
    num_symbols = len(alphabet) + 2
    symbol_map = np.ones(256, np.uint8)
    symbol_map[0], symbol_map[alphabet] = suffix_automaton.PADDING, np.arange(
        2, num_symbols
    )
    automata = df.sparkSession.sparkContext.broadcast([model.moves for model in models])
    labels = np.array([model.name for model in models], object)
    phrase_bits = np.array(
        [math.log2(model.sample_bytes) + LENGTH_BITS for model in models]
    )

    def predict(texts: pa.Array) -> list:
        normalized = _normalize_texts(texts)
        lengths = np.array([len(text) for text in normalized], np.int64)
        chunk_counts = -(-lengths // CHUNK_BYTES)
        padded = b"".join(
            t.ljust(n * CHUNK_BYTES, b"\0") for t, n in zip(normalized, chunk_counts)
        )
        symbols = np.frombuffer(padded.translate(symbol_map.tobytes()), np.uint8)
        symbols = np.ascontiguousarray(symbols.reshape(-1, CHUNK_BYTES).T)

        def count_text_phrases(transitions: np.ndarray) -> np.ndarray:
            transitions = np.column_stack(
                [transitions[:, 0], symbol_map[transitions[:, 1]], transitions[:, 2]]
            )
            phrases_per_chunk = suffix_automaton.count_phrases(
                transitions, symbols, num_symbols
            )
            return np.diff(prefix_sums(phrases_per_chunk)[prefix_sums(chunk_counts)])

        bits = (
            np.column_stack(
                [count_text_phrases(transitions) for transitions in automata.value]
            )
            * phrase_bits
        )
        min_bits = bits.min(axis=1)
        score = 1 / np.exp((min_bits[:, None] - bits) / phrase_bits.mean()).sum(axis=1)
        has_letter = np.array(pc.match_substring_regex(texts, _LETTER).fill_null(False))
        return [
            np.where(has_letter, labels[bits.argmin(axis=1)], UNDETERMINED),
            np.where(has_letter, score, 0.0),
            pa.array(min_bits / np.maximum(lengths, 1), mask=~has_letter),
        ]

    schema = "lang_pred string, score double, bits_per_byte double"
    return make_text_udf(predict, schema, 8 * SLICE_BYTES)(make_valid_utf8("text"))


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Lowercase each text and join its runs of letters with single spaces."""
    return [
        b" ".join(text.translate(_LETTERS).split())
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]
