"""Token counts of a byte-level BPE tokenizer, from a compiled finite-state transducer.

Such a tokenizer first cuts a text into pieces (a word with the space before it, a run of
digits, of signs or of white space, an English contraction) and then merges bytes within
each piece. The cut is a regular one: `compile_cutter` turns its rules into the tables of a
deterministic transducer over eleven classes of characters, whose transitions say where a
piece begins. A text is cut in chunks side by side: each chunk's map from every state to the
state after it is computed first, a parallel prefix scan composes the maps, and a second pass
from the known states reads the output. Pieces are the alphabet of the second level, where
each piece's transition carries the number of tokens it emits. That number comes from the
tokenizer's own merges the first time that a worker meets the piece.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.llm.textarrays import by_slice, hash_spans, string_column

CHUNK = 256
KNOWN_PIECES = 4_000_000  # counts that a worker keeps; then it starts anew
END = "\ud800"  # stands between texts; no valid text holds it

CLASSES = ("space", "blank", "letter", "digit", "sign", "quote", "stmd", "rv", "l", "e", "end")
LETTERS = {"letter", "stmd", "rv", "l", "e"}
#: What the open piece is; "blanks" have at least two characters of white space.
STATES = ("start", "letters", "digits", "signs", "space", "blank", "blanks_space", "blanks", "quote", "quote_rv", "quote_l", "contraction")
#: The vocabulary writes a byte as this character: itself if it can be seen, else the next free one from 256 on.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _SEEN)}
HERE, BEFORE = 1, 2  # a piece begins at this character, at the one before it


def _opened(kind: str) -> str:
    if kind in LETTERS:
        return "letters"
    return {"digit": "digits", "sign": "signs", "end": "start"}.get(kind, kind)


def _step(state: str, kind: str) -> tuple[str, int]:
    """The next state, and where pieces begin, once a character of this class is read."""
    opened = _opened(kind)
    white = kind in ("space", "blank")
    if state == opened and state in ("letters", "digits", "signs") or state == "signs" and kind == "quote":
        return state, 0
    if state in ("space", "blank", "blanks_space", "blanks"):
        if white:
            return "blanks_space" if kind == "space" else "blanks", 0
        if kind == "end":
            return "start", HERE
        if state in ("space", "blanks_space"):  # the last space goes with what follows
            return "signs" if kind == "quote" else opened, BEFORE * (state != "space")
        return opened, HERE | BEFORE * (state == "blanks")
    if state == "quote":
        if kind in ("stmd", "rv", "l"):
            return {"stmd": "contraction", "rv": "quote_rv", "l": "quote_l"}[kind], 0
        if kind in ("sign", "quote"):
            return "signs", 0
    if (state, kind) in (("quote_rv", "e"), ("quote_l", "l")):
        return "contraction", 0
    if state in ("quote_rv", "quote_l"):  # no contraction: its letter begins a word
        return opened, BEFORE | HERE * (kind not in LETTERS)
    return opened, HERE


@cache
def compile_cutter() -> tuple[bytes, bytes]:
    """The next state and the output for every sum of a state's row and a class; states are numbered by their rows."""
    row = {s: i * len(CLASSES) for i, s in enumerate(STATES)}
    steps = [_step(s, c) for s in STATES for c in CLASSES] + [("start", 0)] * (256 - len(STATES) * len(CLASSES))
    return bytes(row[s] for s, _ in steps), bytes(out for _, out in steps)


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110000, CLASSES.index("sign"), np.uint8)
    for code in range(0x110000):
        if (major := unicodedata.category(chr(code))[0]) in "LN":
            kinds[code] = CLASSES.index("letter" if major == "L" else "digit")
    kinds[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = CLASSES.index("blank")
    for kind, characters in {"space": " ", "quote": "'", "stmd": "stmd", "rv": "rv", "l": "l", "e": "e", "end": END}.items():
        kinds[[ord(c) for c in characters]] = CLASSES.index(kind)
    return kinds


def _through(table: bytes, index: np.ndarray) -> np.ndarray:
    return np.frombuffer(index.tobytes().translate(table), np.uint8).reshape(index.shape)


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where pieces begin in an array of code points that ends with END. Each END counts as a piece."""
    following, output = compile_cutter()
    chunks = -(-len(codes) // CHUNK)
    kinds = np.full(chunks * CHUNK, CLASSES.index("end"), np.uint8)
    kinds[: len(codes)] = character_classes()[codes]
    kinds = np.ascontiguousarray(kinds.reshape(chunks, CHUNK).T)
    rows = np.arange(len(STATES), dtype=np.uint8) * np.uint8(len(CLASSES))
    maps = np.repeat(rows[:, None], chunks, 1)
    for kind in kinds:
        maps = _through(following, maps + kind)
    maps = maps // np.uint8(len(CLASSES))
    reach = 1
    while reach < chunks:  # now map i covers the 2 * reach chunks up to i
        maps = np.concatenate([maps[:, :reach], np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), 0)], 1)
        reach *= 2
    state = np.r_[np.uint8(0), maps[0, :-1] * np.uint8(len(CLASSES))]
    out = np.empty_like(kinds)
    for k, kind in enumerate(kinds):
        index = state + kind
        out[k] = _through(output, index)
        state = _through(following, index)
    out = out.T.reshape(-1)[: len(codes)]
    begins = (out & HERE) > 0
    begins[:-1] |= (out[1:] & BEFORE) > 0
    return np.flatnonzero(begins)


class TokenCounter:
    """Counts tokens as the library does for a tokenizer file's text, without tokens added around a text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        described = json.loads(definition)
        cut = described["pre_tokenizer"]
        if described["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
            raise ValueError("only byte-level tokenizers with the standard cut and no normalizer are supported")
        self.special = [t["content"] for t in described["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in described["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.merges = Tokenizer.from_str(definition).model
        self.pieces, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _emitted(self, text: str, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The tokens of each piece."""
        ends = np.r_[starts[1:], len(codes)]
        found, first, which = np.unique(hash_spans(codes, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pieces, found), max(0, len(self.pieces) - 1))
        known = self.pieces[at] == found if len(self.pieces) else np.zeros(len(found), bool)
        counts = np.zeros(len(found), np.int64)
        counts[known] = self.counts[at[known]]
        if not known.all():
            new = first[~known]
            pieces = [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            counts[~known] = [0 if p == END else len(self.merges.tokenize(p.encode().decode("latin-1").translate(BYTE_SIGNS))) for p in pieces]
            if len(self.pieces) + len(new) > KNOWN_PIECES:
                self.pieces, self.counts = found, counts
            else:
                order = np.argsort(merged := np.r_[self.pieces, found[~known]])
                self.pieces, self.counts = merged[order], np.r_[self.counts, counts[~known]][order]
        return counts[which]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        special = np.zeros(len(texts), np.int64)
        parts = np.ones(len(texts), np.int64)
        if any(s in joined for joined in [END.join(texts)] for s in self.special):
            for k, text in enumerate(texts):
                for s in self.special:
                    special[k] += text.count(s)
                    text = text.replace(s, END)
                texts[k], parts[k] = text, special[k] + 1
        text = END.join([*texts, ""])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            return special
        starts = piece_starts(codes)
        sums = np.r_[0, np.cumsum(self._emitted(text, codes, starts))]
        ends = np.flatnonzero(codes == ord(END))[np.cumsum(parts) - 1]
        return np.diff(np.r_[0, sums[np.searchsorted(starts, ends)]]) + special


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs` (doc_id, text and any other columns).

    `tokenizer` is the path of a tokenizer definition in JSON, read on the driver. Null and empty
    texts have no tokens. Strings of special tokens within a text count as those tokens, as the
    library has it by default. Repeated rows and rows without doc_id are counted like any other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = string_column(batch.column("text")).to_pylist()
            return pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": counter.count(texts)})

        yield from by_slice(work)(batches)

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)


_counters: dict[int, TokenCounter] = {}


def _counter(definition) -> TokenCounter:
    """One counter for each tokenizer and worker, so that later tasks know the pieces of earlier ones."""
    key = hash(definition.value)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(definition.value)
    return _counters[key]
