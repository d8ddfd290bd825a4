"""Byte-level BPE as a streaming transducer, and its decoder.

A text is cut into pieces (words, numbers, signs, white space) and each piece's bytes
are merged pair by pair in the order of the merge list. What follows a byte can change
the tokens before it only over a bounded distance: a merge is undone only by an earlier
merge that takes its right-hand part, which in turn is undone only by a still earlier
one, and so on. :func:`sufficient_lookahead` computes the longest such chain of a merge
list in bytes. The encoder therefore emits a token as soon as that many bytes follow it
and forgets it, so that memory stays constant however long a piece is.

The decoder is a state machine from bytes to text: it emits each character once its last
byte has come, and U+FFFD for bytes that are no UTF-8.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# The piece pattern of byte-level BPE vocabularies of this kind.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same pieces from Python's own matcher, which is faster, for texts of Western European letters
# and common signs; elsewhere its classes of letters and numbers differ.
PLAIN_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]++| ?\d++| ?(?:[^\w\s]|_)++|\s+(?!\S)|\s+")
PLAIN = re.compile(r"[\t\n\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*+")
_KINDS = regex.compile(r"(\p{L}+)|(\p{N}+)|([^\s\p{L}\p{N}]+)|\s+")
_OPEN_CHARS = 4_096
_CHUNK_CHARS = 1 << 16
_ROWS = 500  # rows whose results are in memory at a time
_PAIR = 1 << 32


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1 characters
    stand for themselves, the other bytes in turn for the characters from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes to the right of a token that can still change it, at most.

    For the merge of rank r with right-hand part c, the chain goes on where c, or a part
    at c's right edge before it is merged away, is taken by a merge of a lower rank.
    """
    made = {a + b: (r, b) for r, (a, b) in reversed(list(enumerate(merges)))}
    ranks: dict[bytes, list[int]] = {}
    longest: dict[bytes, list[int]] = {}  # running maximum over the merges that take this left part

    def reach(token: bytes, before: int) -> int:
        best = 0
        while token:
            i = bisect_left(ranks.get(token, ()), before)
            if i:
                best = max(best, longest[token][i - 1])
            before, token = made.get(token, (0, b""))
        return best

    most = 0
    for r, (a, b) in enumerate(merges):
        chain = len(b) + reach(b, r)
        most = max(most, chain)
        ranks.setdefault(a, []).append(r)
        longest.setdefault(a, []).append(max(chain, longest[a][-1] if longest.get(a) else 0))
    return most


class Vocabulary:
    """A byte-level BPE vocabulary from the text of a ``tokenizers`` JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merges = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        # (left id, right id) as one number -> rank and id of the merged token
        self.merged_id: list[int] = [self.ids[a + b] for a, b in self.merges]
        self.ranks = {self.ids[a] * _PAIR + self.ids[b]: r for r, (a, b) in reversed(list(enumerate(self.merges)))}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        self.bytes_of = np.empty(max([*self.ids.values(), *self.special.values()]) + 1, object)
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes_of[i] = token

    @cached_property
    def lookahead(self) -> int:
        return sufficient_lookahead(self.merges)


class Encoder(dict):
    """Text in, token ids out, with memory that does not grow with the text.

    As a mapping it remembers the ids of recent short pieces, up to ``remembered`` of them.
    """

    remembered = 100_000  # some 20 MB in every Python worker

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        self.longest_special = max(map(len, vocabulary.special), default=1)

    def __missing__(self, piece: str) -> list[int]:
        ids, rest = self._stable(piece.encode("utf-8"))
        ids += self._merged(rest)
        if len(piece) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[piece] = tuple(ids)
        return ids

    def _merged(self, data: bytes) -> list[int]:
        """The tokens of a short piece: merge the lowest-ranked pair, leftmost first, until none is left."""
        rank, merged_id, none = self.v.ranks.get, self.v.merged_id, len(self.v.merges)
        parts = [*map(self.v.byte_ids.__getitem__, data)]
        pairs = [rank(a * _PAIR + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) != none:
            i = pairs.index(least)
            parts[i] = merged_id[least]
            del parts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] * _PAIR + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] * _PAIR + parts[i + 1], none)
        return parts

    def _stable(self, data: bytes) -> tuple[list[int], bytes]:
        """Ids that no continuation of ``data`` can change, and the bytes not yet emitted."""
        out, at, ahead = [], 0, self.v.lookahead
        while len(data) - at > 2 * ahead:
            window = data[at:at + 4 * ahead]
            done = 0
            for token in self._merged(window):
                size = len(self.v.bytes_of[token])
                if done + size > len(window) - ahead:
                    break
                out.append(token)
                done += size
            at += done
        return out, data[at:]

    def encode(self, chunks: Iterable[str]) -> Iterator[array]:
        """The ids of the text that the chunks make together, chunk by chunk."""
        text, inside, rest = "", 0, b""  # inside: the kind of a long piece that is open, whose bytes wait in rest
        for chunk, last in _with_last(chunks):
            text += chunk
            out = array("i")
            at = 0
            for found in [*self.special.finditer(text), None]:
                # Without a special token ahead, the end may hold the first part of one.
                stop = found.start() if found else len(text) if last else max(at, len(text) - self.longest_special)
                at, inside, rest = self._plain(text, at, stop, found is not None or last, inside, rest, out)
                if found:
                    out.append(self.v.special[found[0]])
                    at = found.end()
            text = text[at:]
            yield out

    def _plain(self, text: str, at: int, stop: int, closed: bool, inside: int, rest: bytes, out: array):
        """Encode text[at:stop]; unless ``closed``, more text follows and the last piece stays open."""
        if inside:
            more = _KINDS.match(text, at, stop)
            same = more is not None and more.lastindex == inside
            end = more.end() if same else at
            ids, rest = self._stable(rest + text[at:end].encode("utf-8"))
            out.extend(ids)
            if end == stop and not closed:
                return end, inside, rest
            out.extend(self._merged(rest))
            at, inside, rest = end, 0, b""
        part = text[at:stop]
        pieces = (PLAIN_PIECES if PLAIN.fullmatch(part) else PIECES).findall(part)
        if not closed and pieces:
            # White space and contractions depend on what follows: hold back the last two pieces.
            held = sum(map(len, pieces[-2:]))
            kind = _KINDS.fullmatch(pieces[-1].removeprefix(" "))
            if len(pieces[-1]) > _OPEN_CHARS and kind and kind.lastindex:
                inside, held = kind.lastindex, 0
                ids, rest = self._stable(pieces.pop().encode("utf-8"))
            else:
                del pieces[-2:]
                ids = []
            stop -= held
        else:
            ids = []
        out.extend(chain.from_iterable(map(self.__getitem__, pieces)))
        out.extend(ids)
        return stop, inside, rest


def _with_last(chunks: Iterable[str]) -> Iterator[tuple[str, bool]]:
    before = None
    for chunk in chunks:
        if before is not None:
            yield before, False
        before = chunk
    yield before or "", True


def decode(ids: np.ndarray, tokens: np.ndarray) -> Iterator[str]:
    """Text as soon as its bytes are complete; ``tokens`` holds the bytes of each id."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), _CHUNK_CHARS):
        yield state.decode(b"".join(tokens[ids[at:at + _CHUNK_CHARS]].tolist()))
    yield state.decode(b"", final=True)


# ------------------------------------------------------------ on DataFrames


@lru_cache(maxsize=2)
def _encoder(source: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(Vocabulary(source))


@lru_cache(maxsize=2)
def _token_bytes(source: str) -> np.ndarray:
    """All that decoding needs of a vocabulary."""
    return Vocabulary(source).bytes_of


def read_vocabulary(df: DataFrame, path: str):
    """The vocabulary file's text, read by the Spark driver and shared with the executors.

    A vocabulary file has a fixed size of a few MB.
    """
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _with_column(df: DataFrame, name: str, kind, convert) -> DataFrame:
    """``df`` with ``name`` set by ``convert(record batch) -> Arrow array`` in Python tasks."""
    schema = StructType([*(f for f in df.schema if f.name != name), StructField(name, kind)])

    def run(batches):
        change = convert()
        for received in batches:
            for at in range(0, received.num_rows, _ROWS):
                batch = received.slice(at, _ROWS)
                columns = {n: batch.column(n) for n in batch.schema.names if n != name}
                yield pa.RecordBatch.from_arrays([*columns.values(), change(batch)], [*columns, name])

    return df.mapInArrow(run, schema)


def encode_column(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of ``text`` in ``ids``; a null text has none.

    The vocabulary's special tokens are recognised where their strings stand in a text.
    A column named like ``ids`` is replaced.
    """
    source = read_vocabulary(df, vocabulary_path)

    def convert():
        encoder = _encoder(source.value)

        def change(batch):
            values, ends = array("i"), array("i", [0])
            for value in batch.column(text):
                s = value.as_py() or ""
                for part in encoder.encode(s[i:i + _CHUNK_CHARS] for i in range(0, len(s), _CHUNK_CHARS)):
                    values.extend(part)
                ends.append(len(values))
            return pa.ListArray.from_arrays(pa.array(memoryview(ends), pa.int32()), pa.array(memoryview(values), pa.int32()))

        return change

    return _with_column(df, ids, ArrayType(IntegerType()), convert)


def decode_column(df: DataFrame, vocabulary_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with the text of the token ids in ``text``; null ids give the empty text."""
    source = read_vocabulary(df, vocabulary_path)

    def convert():
        tokens = _token_bytes(source.value)

        def text_of(found) -> str:
            return "".join(decode(found.values.to_numpy(zero_copy_only=False), tokens)) if found.is_valid else ""

        return lambda batch: pa.array(map(text_of, batch.column(ids)), pa.string())

    return _with_column(df, text, StringType(), convert)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the decimal ids joined by commas and of the decoded text; equal
    decoded and original digests prove a lossless round trip. A null text is empty.
    """
    coded = encode_column(docs.select("doc_id", "text"), vocabulary_path)
    coded = coded.select("doc_id", "ids")
    back = decode_column(coded, vocabulary_path, text="decoded")
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
