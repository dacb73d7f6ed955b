"""Token counts of texts, without tokenizing words that are tokens themselves.

Byte-level BPE cuts a text into pre-tokens and merges each on its own. For
every string of the vocabulary the tokenizer itself shows beforehand whether
it encodes alone as one token. Those pre-tokens count one; only the rest are
merged, each distinct one once per task as a rule.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.hashing import slices

#: How byte-level BPE of this family cuts a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Strings of the vocabulary that encode alone as one token and are one pre-token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = sorted(tokenizer.get_vocab().values())
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if s not in special]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    cut = regex.compile(PRE_TOKENS)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1 and cut.fullmatch(s))


class Remembered(dict):
    """Results of a function by argument; emptied back to what is known beforehand at `limit` entries."""

    def __init__(self, compute: Callable, known: dict | None = None, limit: int = 200_000):
        super().__init__(known or {})
        self.compute, self.known, self.limit = compute, known or {}, limit + len(known or {})

    def __missing__(self, key: str):
        if len(self) >= self.limit:
            self.clear()
            self.update(self.known)
        value = self[key] = self.compute(key)
        return value


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def token_counter(definition: str, whole: frozenset[str]) -> Callable[[str], int]:
    """A function from a text to its number of tokens, for a tokenizer given as JSON.

    Special tokens written out in a text count as one token, as the tokenizer
    treats them by default. No pre-token runs from another character into a
    space, so a single-spaced text is cut at its spaces and each distinct
    space-led piece is cut further and looked up once.
    """
    tokenizer = Tokenizer.from_str(definition)
    merge, alphabet = tokenizer.model.tokenize, dict(enumerate(byte_alphabet()))
    merged = lambda piece: len(merge(piece.encode().decode("latin-1").translate(alphabet)))
    lengths = Remembered(merged, dict.fromkeys(whole, 1))
    cut = regex.compile(PRE_TOKENS).findall
    plain = lambda text: sum(map(lengths.__getitem__, cut(text)))
    after_space = Remembered(lambda word: plain(" " + word))
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    at_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))

    def count(text: str) -> int:
        if any(s in text for s in special):
            parts = at_special.split(text)
            return len(parts) - 1 + sum(map(count, parts))
        if "  " in text or text.endswith(" "):
            return plain(text)
        first, *rest = text.split(" ")
        return plain(first) + sum(map(after_space.__getitem__, rest))

    return count


def with_token_counts(docs: DataFrame, tokenizer: str, column: str = "n_tokens") -> DataFrame:
    """`doc_id`, `n_bytes` (UTF-8) and the token count of each row of `docs`.

    `tokenizer` is the path of a byte-level BPE definition (JSON) that the
    driver can read; executors get its content with the tasks. Null texts
    count as empty: zero bytes and tokens. Each repeated row gets its count;
    other columns are not read.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    whole = whole_tokens(Tokenizer.from_str(definition))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(definition, whole)
        for batch in slices(batches, "text"):
            counts = pa.array([count(text) if text else 0 for text in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", column])

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n_bytes"), "text")
    return texts.mapInArrow(run, f"doc_id long, n_bytes long, {column} long")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Token counts of all documents and whether they exceed a context of `limit` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
