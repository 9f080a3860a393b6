"""Column expressions for tokenization and stop word removal."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
)

MIN_WORD_LENGTH = 3
_LOWERCASE_TABLE = bytes(range(256)).lower()
_DELETED_BYTES = bytes(range(256)).translate(None, f"{string.ascii_letters} ".encode())

# Default stop words: common English words, then residual tokens from markup and URLs.
# Only words of three or more letters are listed, since shorter ones are never tokens.
ENGLISH_STOP_WORDS = """
    about above after again against all and any are arent because been before being below between
    both but can cant come could couldnt did didn does doesnt doing dont down during each few
    finally for from further had hadnt has hasnt have havent having her here hers herself him
    himself his how into isnt its itself just might more most must myself nor not now off once
    only other our ours ourselves out over own said same she should shouldnt some such than that
    thats the their theirs them themselves then there these they this those through too under
    until very was wasnt were werent what when where which while who whom why will with wont
    would you your yours yourself yourselves
""".split()
MARKUP_STOP_WORDS = """
    align arial background bgcolor block blockquote body cellpadding cellspacing center color del
    display div font gov head height helvetica href html http img jsp nbsp net png sans serif
    span src strong style tdtable tdtr text valign width www
""".split()
DEFAULT_STOP_WORDS = (*ENGLISH_STOP_WORDS, *MARKUP_STOP_WORDS)


def tokenize(text: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates. Null gives an empty array.

    The space character is the only delimiter. All other characters except ASCII letters are
    removed, so ``a.b@example.org`` gives ``abexampleorg``.
    """
    normalized = lower(regexp_replace(coalesce(text, lit("")), r"[^\p{Alpha} ]+", ""))
    return F.filter(
        split(normalized, " "), lambda token: octet_length(token) >= min_length
    )


def tokenize_batch(texts: pa.Array) -> pa.Array:
    """Tokenize an Arrow batch like :func:`tokenize`, for text that is already in Python."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    normalized = [text.translate(_LOWERCASE_TABLE, _DELETED_BYTES) for text in encoded]
    token_lists = pc.split_pattern(pa.array(normalized, texts.type), " ")
    tokens = token_lists.flatten()
    keep_mask = pc.greater_equal(pc.binary_length(tokens), MIN_WORD_LENGTH)
    return pa.ListArray.from_arrays(
        compute_filtered_offsets(token_lists, keep_mask), tokens.filter(keep_mask)
    )


def compute_filtered_offsets(token_lists: pa.Array, keep_mask: pa.Array) -> np.ndarray:
    """Compute the offsets of ``token_lists`` after filtering its flat values by ``keep_mask``."""
    end_offsets = pc.list_value_length(token_lists).fill_null(0).to_numpy().cumsum()
    return np.flatnonzero(keep_mask.to_numpy(zero_copy_only=False)).searchsorted(
        np.append(0, end_offsets)
    )


def remove_stop_words(
    tokens: Column, stop_words: Iterable[str] = DEFAULT_STOP_WORDS
) -> Column:
    """Remove stop words, given in any case, from an array of lowercase tokens."""
    lowercase_stop_words = sorted({word.lower() for word in stop_words})
    return F.filter(tokens, lambda token: ~token.isin(lowercase_stop_words))
