"""Token counts with a shortcut for pre-tokens that are one token.

Merging is what costs time in byte-pair encoding. The tokenizer itself proves,
once, which strings of its vocabulary it encodes to a single token; each of them
counts as one wherever it is a whole pre-token, and only the other pre-tokens
are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer


#: Pre-tokens of English contractions, letters, single digits and other signs, as the word-end vocabulary splits them.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Merged pre-tokens whose counts a task remembers.
REMEMBERED = 200_000


def whole_tokens(tokenizer: Tokenizer, word_end: str = "</w>") -> list[str]:
    """Vocabulary strings of plain ASCII that as whole pre-tokens encode to exactly one token."""
    words = [t.removesuffix(word_end) for t in tokenizer.get_vocab() if t.endswith(word_end)]
    plain = [w for w in words if w and w.isascii() and w == w.lower() and regex.fullmatch(PRE_TOKENS, w)]
    return [w for w, e in zip(plain, tokenizer.encode_batch(plain, add_special_tokens=False)) if len(e.ids) == 1]


class TokenCounter:
    """Counts the tokens of texts; built in each task from the tokenizer's own definition."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole
        self.merged: dict[str, int] = {}
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pattern = regex.compile(PRE_TOKENS)

    def _merge(self, word: str) -> int:
        count = self.merged.get(word)
        if count is None:
            count = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            self.merged[word] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not text.isascii() or (self.special and self.special.search(text)):
            return self._count_general(text)
        return self._count_words(Counter(self.pattern.findall(text.lower())))

    def _count_words(self, found: Counter[str]) -> int:
        whole = self.whole
        return sum(n if w in whole else n * self._merge(w) for w, n in found.items())

    def _count_general(self, text: str) -> int:
        """Special strings are one token each; the library normalises and splits what lies between them."""
        pieces = self.special.split(text) if self.special else [text]
        count = len(pieces) - 1
        for piece in pieces:
            normal = self.tokenizer.normalizer.normalize_str(piece)
            count += self._count_words(Counter(self.pattern.findall(normal)))
        return count


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048) -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_path`` names a tokenizer definition with word ends, read by the
    session's own process and sent to the tasks. Defined results: a NULL text
    counts as empty, with no bytes and no tokens; repeated rows each get a row;
    an empty table gives an empty result; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, frozenset(whole_tokens(Tokenizer.from_str(definition)))))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias(id_column), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
