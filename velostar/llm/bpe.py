"""Exact BPE token ids by dynamic programming over prefixes, and their decoding.

In byte-pair encoding every prefix of a word has exactly one last token.  It
is found without replaying merges: the tokens that are suffixes of the
prefix are visited along suffix links (the part of a suffix automaton that
ends in vocabulary tokens), longest first, and such a token is the last one
if it can stand next to the last token of what is left of it, that is, if no
merge would ever have joined the two across their border.  The last token of
every prefix that is asked for is kept, and following these back from the
end of the word gives its ids.

The vocabulary comes from a tokenizer file of the kind whose words end in a
marker (``end_of_word_suffix``), with NFC, white-space and lower-case
normalisation and byte-level symbols.  The file is read once on the Spark
driver and sent to the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velostar.llm.common import slices

# Words remembered per Python worker; beyond this the oldest are worked out anew when they return.
REMEMBERED_WORDS = 300_000
# A word's last byte is a symbol of its own ("byte plus end of word"), written
# as the byte's character moved up by this much.
_FINAL = 0x1000
_NEVER = float("inf")
# str.split() also cuts at the information separators, which are not white space to the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the rest are numbered from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class _Remembered(dict):
    """A dict that computes what it lacks and keeps what was asked for at least twice.

    First answers wait in ``recent``, which is emptied when full, so a long
    tail of words that occur once does not push out the common ones.
    """

    def __init__(self, compute, most: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.most, self.recent = compute, most, {}

    def __missing__(self, key):
        value = self.recent.pop(key, None)
        if value is None:
            value = self.compute(key)
            if len(self.recent) >= self.most // 2:
                self.recent.clear()
            self.recent[key] = value
            return value
        if len(self) >= self.most:
            for old in list(self)[: self.most // 2]:
                del self[old]
        self[key] = value
        return value


class WordEncoder:
    """Encodes and decodes whole texts word by word; subclasses say how one word is encoded."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self._pieces = regex.compile(split).findall
        self._marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._to_symbols = byte_characters()
        self._word_ids = _Remembered(self.encode_word)
        self._chunk_ids = _Remembered(self._encode_chunk)

    def encode_word(self, word: str) -> bytes:
        """The ids of one lower-cased word as unsigned 32-bit integers."""
        raise NotImplementedError

    def _encode_chunk(self, chunk: str) -> bytes:
        """A run of text without white space, which no token crosses."""
        if chunk.isascii():
            plain = chunk.lower()
            if plain.isalpha():
                return self._word_ids[plain] if plain != chunk else self.encode_word(plain)
        else:
            # Each capital sigma becomes the same letter, wherever in a word it stands.
            plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return b"".join(map(self._word_ids.__getitem__, self._pieces(plain)))

    def encode(self, text: str) -> bytes:
        """The ids of the whole text as unsigned 32-bit little-endian integers."""
        if self._marks is not None and "<|" in text:
            parts = self._marks.split(text)
            return b"".join(array("I", [self.special[p]]).tobytes() if i % 2 else self._plain(p)
                            for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        chunks = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self._chunk_ids.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` with a space between them, special tokens included."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


class PrefixEncoder(WordEncoder):
    """Finds each word's ids through the last tokens of its prefixes."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._learn(json.loads(tokenizer_json)["model"]["merges"])

    def _symbols(self, token: str) -> str:
        if token.endswith(self.end) and token != self.end:
            body = token[: -len(self.end)]
            return body[:-1] + chr(ord(body[-1]) + _FINAL)
        return token

    def _learn(self, merges) -> None:
        """The merge table, each token's own last merge, and the suffix links of reachable tokens."""
        self._joined: dict[tuple[str, str], int] = {}
        self._made: dict[str, tuple[int, str, str]] = {}
        reachable = {s for s in map(self._symbols, self.ids) if len(s) == 1}
        for rank, merge in enumerate(merges):
            left, right = map(self._symbols, merge.split(" ") if isinstance(merge, str) else merge)
            self._joined.setdefault((left, right), rank)
            self._made.setdefault(left + right, (rank, left, right))
        for token, (rank, left, right) in self._made.items():
            if left in reachable and right in reachable and self._side_by_side(left, right, rank):
                reachable.add(token)
        self._symbol_ids = {s: i for t, i in self.ids.items() if (s := self._symbols(t)) in reachable}
        self._longest = max(map(len, self._symbol_ids))
        self._shorter = {t: self._suffix_token(t, 1, len(t)) for t in self._symbol_ids if len(t) > 1}
        self._fits = _Remembered(lambda pair: self._side_by_side(*pair))

    def _suffix_token(self, symbols: str, start: int, end: int) -> str:
        """The longest token that ends at ``end`` and begins at ``start`` or later."""
        tokens = self._symbol_ids
        for at in range(max(start, end - self._longest), end):
            if symbols[at:end] in tokens:
                return symbols[at:end]
        raise ValueError(f"the vocabulary lacks the symbol {symbols[end - 1:end]!r}")

    def _side_by_side(self, left: str, right: str, until: float = _NEVER) -> bool:
        """True when no merge before ``until`` joins the two tokens across their border.

        The tokens are taken apart again, latest merge first; at each step the
        symbols that touched at that time must have had no merge in between
        that came earlier.  Equal merges run from left to right.
        """
        while True:
            if self._joined.get((left, right), _NEVER) < until:
                return False
            was_left, was_right = self._made.get(left), self._made.get(right)
            if was_left is None and was_right is None:
                return True
            if was_right is None or (was_left is not None and was_left[0] > was_right[0]):
                until, left = was_left[0], was_left[2]
            else:
                until, right = was_right[0] + 1, was_right[1]

    def encode_word(self, word: str) -> bytes:
        """The ids of one lower-cased word as unsigned 32-bit integers."""
        symbols = "".join(map(self._to_symbols.__getitem__, word.encode("utf-8", "replace")))
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + _FINAL)
        last: list[str | None] = [None] * (len(symbols) + 1)
        tried, wanted, fits = {}, [len(symbols)], self._fits
        while wanted:
            end = wanted[-1]
            token = tried.get(end) or self._suffix_token(symbols, 0, end)
            while start := end - len(token):
                if last[start] is None:
                    tried[end] = token
                    wanted.append(start)
                    break
                if fits[last[start], token]:
                    break
                token = self._shorter[token]
            if not start or last[start] is not None:
                last[end] = token
                wanted.pop()
        ids, at = array("I"), len(symbols)
        while at:
            token = last[at]
            ids.append(self._symbol_ids[token])
            at -= len(token)
        ids.reverse()
        return ids.tobytes()


class LibraryEncoder(WordEncoder):
    """Leaves words to the ``tokenizers`` library's own model."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._model = Tokenizer.from_str(tokenizer_json).model

    def encode_word(self, word: str) -> bytes:
        symbols = "".join(map(self._to_symbols.__getitem__, word.encode("utf-8", "replace")))
        return array("I", [t.id for t in self._model.tokenize(symbols)]).tobytes()


@lru_cache(maxsize=2)
def encoder(kind: type[WordEncoder], tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a vocabulary; built once per Python worker."""
    return kind(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: (id, ``n_tokens``, ``ids``, ``decoded``).

    ``ids`` holds the token ids of the whole text as little-endian unsigned
    32-bit integers, ``decoded`` the text those ids stand for.  A missing or
    blank text has no tokens.  Repeated rows and missing ids pass through;
    other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        known = encoder(PrefixEncoder, vocabulary.value)
        for batch in batches:
            for part in slices(batch):
                ids = [known.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.string())],
                    names=[id_column, "n_tokens", "ids", "decoded"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        encode, f"`{id_column}` long, n_tokens long, ids binary, decoded string")
