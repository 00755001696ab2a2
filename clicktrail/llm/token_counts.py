"""Token counts of texts under a byte-level BPE tokenizer, by finite-state transducers.

Two deterministic transducers replace the tokenizer:

* One splits text into the pieces that BPE works on.  It has a dozen states,
  so a chunk of text is a small map from start state to end state.  The maps
  of all chunks are computed side by side and composed by a parallel prefix
  scan; the scan gives each chunk its true start state, and a second pass
  emits the cuts.
* One reads the bytes of a piece, and each transition carries the number of
  tokens it adds to the count.  Its states are found when texts first need
  them and kept for later pieces.

A tokenizer file is read once, where the query is planned; its content
travels to the tasks with the function.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.buffers import distinct_parts, per_row, text_slices

# Classes of characters that the split pattern tells apart.  A character that
# begins a text has its class plus FIRST.
OTHER, LETTER, NUMBER, SPACE, BLANK, QUOTE, E, L, R, V, STDM = range(11)
FIRST = 11
# What the current piece holds so far.
(NOTHING, LETTERS, NUMBERS, OTHERS, ONE_SPACE, ONE_BLANK, ENDS_SPACE, ENDS_BLANK, QUOTED, QUOTE_R, QUOTE_V, QUOTE_L) = range(12)
CUT_HERE, CUT_BEFORE_LAST = 1, 2


def _begin(kind: int) -> int:
    """State after a piece's first character."""
    return {OTHER: OTHERS, NUMBER: NUMBERS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, QUOTE: QUOTED}.get(kind, LETTERS)


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and cuts when a character of ``kind`` follows ``state``."""
    if kind >= FIRST:
        pending = state in (QUOTE_R, QUOTE_V, QUOTE_L)
        return _begin(kind - FIRST), CUT_HERE | (CUT_BEFORE_LAST if pending else 0)
    fresh = _begin(kind), CUT_HERE
    letter, white = kind in (LETTER, E, L, R, V, STDM), kind in (SPACE, BLANK)
    run = _begin(OTHER if kind == QUOTE else kind)
    if state == NOTHING:
        return fresh
    if state in (LETTERS, NUMBERS, OTHERS):
        return (state, 0) if run == state else fresh
    if state in (ONE_SPACE, ONE_BLANK, ENDS_SPACE, ENDS_BLANK):
        if white:
            return (ENDS_SPACE if kind == SPACE else ENDS_BLANK), 0
        # The last white character of a longer run leaves it; a space joins what follows.
        before = CUT_BEFORE_LAST if state in (ENDS_SPACE, ENDS_BLANK) else 0
        return (run, before) if state in (ONE_SPACE, ENDS_SPACE) else (fresh[0], fresh[1] | before)
    if state == QUOTED:
        if kind == STDM:
            return NOTHING, 0
        if kind in (R, V, L):
            return {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
        return (OTHERS, 0) if run == OTHERS else fresh
    if kind == (L if state == QUOTE_L else E):
        return NOTHING, 0
    return (LETTERS, CUT_BEFORE_LAST) if letter else (fresh[0], fresh[1] | CUT_BEFORE_LAST)


_STATES, _KINDS = 12, 2 * FIRST + 1
_PAD = _KINDS - 1  # leaves the state as it is
_NEXT = np.zeros((_STATES, _KINDS), np.intp)
_CUTS = np.zeros((_STATES, _KINDS), np.uint8)
for _s in range(_STATES):
    _NEXT[_s, _PAD] = _s
    for _k in range(_PAD):
        _NEXT[_s, _k], _CUTS[_s, _k] = _step(_s, _k)


def split_cuts(kinds: np.ndarray, width: int = 512) -> np.ndarray:
    """Whether a piece starts at each character, given the characters' classes."""
    chunks = -(-(len(kinds) + 1) // width)
    padded = np.full(chunks * width, _PAD, np.intp)
    padded[: len(kinds)] = kinds
    padded[len(kinds)] = FIRST + OTHER  # ends the last text
    columns = np.ascontiguousarray(padded.reshape(chunks, width).T)
    ahead = (_NEXT * _KINDS).ravel()
    maps = np.repeat(np.arange(_STATES)[:, None] * _KINDS, chunks, axis=1)
    for column in columns:
        maps = ahead.take(maps + column)
    maps //= _KINDS
    reach = 1
    while reach < chunks:  # afterwards each map leads from the start of the text to the chunk's end
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].copy(), axis=0)
        reach *= 2
    state = np.concatenate([[NOTHING], maps[NOTHING, :-1]]) * _KINDS
    cuts, emitted = _CUTS.ravel(), np.empty((width, chunks), np.uint8)
    for row, column in enumerate(columns):
        at = state + column
        emitted[row] = cuts.take(at)
        state = ahead.take(at)
    emitted = emitted.T.ravel()[: len(kinds) + 1]
    found = (emitted[:-1] & CUT_HERE).astype(bool)
    found |= (emitted[1:] & CUT_BEFORE_LAST).astype(bool)
    return found


#: A table entry is the next state and, in its low bits, the tokens added plus _ADD_ZERO.
_ADD_BITS, _ADD_ZERO = 10, 512


class PieceCounter:
    """Counts the tokens of pieces with a transducer that is built as pieces need it.

    BPE keeps the tokens of a prefix up to the last token boundary, so the
    tokens of a prefix follow from the tokens of its shorter prefixes.  A
    state holds what later bytes can still depend on: each open start of a
    longer token (as a node of the vocabulary's trie), the token before it,
    and the count there relative to the count now.  ``most_states`` bounds
    the memory: beyond it the transducer is emptied and grows anew, which
    changes the time but not the counts.
    """

    def __init__(self, tokens: list[bytes], merges: list[tuple[bytes, bytes]], most_states: int = 200_000):
        self.tokens = tokens
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.child: dict[int, int] = {}  # by node * 256 + byte; the root is node 0
        self.token_at = [-1]
        self.inner = [True]  # whether a longer token continues the node
        for number, token in enumerate(tokens):
            node = 0
            for byte in token:
                self.inner[node] = True
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.token_at)
                    self.token_at.append(-1)
                    self.inner.append(False)
                node = self.child[key]
            self.token_at[node] = number
        self.apart: dict[int, bool] = {}
        self.most_states = most_states
        self._empty()

    def _empty(self) -> None:
        start = (0, -1, 0)
        self.ids, self.states = {start: 0}, [start]
        self.column = np.full(256, -1, np.intp)  # the table has columns only for bytes that occur
        self.width = 64
        self.table = np.full((1024, self.width), -1, np.int32)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they meet."""
        ends = self.tokens[left], self.tokens[right]
        parts, ranks = [bytes([b]) for b in ends[0] + ends[1]], self.ranks
        none = len(ranks)
        while len(parts) > 1:
            found = [ranks.get(pair, none) for pair in zip(parts, parts[1:])]
            rank = min(found)
            if rank == none:
                break
            at = found.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [*ends]

    def _extend(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` under ``byte``."""
        held, child, token_at, inner, apart = self.states[state], self.child, self.token_at, self.inner, self.apart
        grown, last, add = [], -1, 0
        for at in range(0, len(held), 3):
            node = child.get(held[at] << 8 | byte)
            if node is None:
                continue
            before, count = held[at + 1], held[at + 2]
            token = token_at[node]
            if last < 0 <= token:
                pair = before << 32 | token
                fits = before < 0 or apart.get(pair)
                if fits is None:
                    if len(apart) > 1_000_000:
                        apart.clear()
                    fits = apart[pair] = self._stay_apart(before, token)
                if fits:
                    last, add = token, count + 1
            if inner[node]:
                grown.append((node, before, count))
        after = tuple(x for node, before, count in grown for x in (node, before, count - add)) + (0, last, 0)
        number = self.ids.get(after)
        if number is None:
            number = self.ids[after] = len(self.states)
            self.states.append(after)
            if number >= len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, self.column[byte]] = number << _ADD_BITS | add + _ADD_ZERO

    def _see(self, data: np.ndarray) -> None:
        """Give each byte that occurs a column of the table."""
        new = np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column < 0))
        used = int(self.column.max()) + 1
        self.column[new] = np.arange(used, used + len(new))
        if used + len(new) > self.width:
            self.width = 128 if used + len(new) <= 128 else 256
            wider = np.full((len(self.table), self.width), -1, np.int32)
            wider[:, : self.table.shape[1]] = self.table
            self.table = wider

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each piece between neighbouring ``offsets`` of ``data``."""
        if len(self.states) > self.most_states:
            self._empty()
        self._see(data)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        total, state = np.zeros(len(order), np.int64), np.zeros(len(order), np.intp)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -step))  # pieces longer than step
            bytes_now = data[starts[:live] + step]
            at = state[:live] * self.width + self.column[bytes_now]
            found = self.table.ravel().take(at)
            unknown = found < 0
            if unknown.any():
                for pair in np.unique(state[:live][unknown] << 8 | bytes_now[unknown]).tolist():
                    self._extend(pair >> 8, pair & 255)
                found = self.table.ravel().take(at)
            total[:live] += (found & (1 << _ADD_BITS) - 1) - _ADD_ZERO
            state[:live] = found >> _ADD_BITS
        result = np.empty_like(total)
        result[order] = total
        return result


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def _kinds_of_characters() -> np.ndarray:
    """Class of every code point, by the Unicode tables of the tokenizer library."""
    from tokenizers import Regex, pre_tokenizers

    kinds = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        remove = pre_tokenizers.Split(Regex(pattern), "removed")
        for first in range(0, 0x110000, 2048):
            block = [c for c in range(first, first + 2048) if not 0xD800 <= c < 0xE000]
            kept = {ord(c) for part, _ in remove.pre_tokenize_str("".join(map(chr, block))) for c in part}
            kinds[[c for c in block if c not in kept]] = kind
    kinds[ord(" ")], kinds[ord("'")] = SPACE, QUOTE
    for letters, kind in (("e", E), ("l", L), ("r", R), ("v", V), ("stdm", STDM)):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


class ByteBpeCounter:
    """Counts the tokens of texts as a byte-level BPE tokenizer file defines them.

    Strings of added tokens inside a text count as one token each, as the
    tokenizer library has it by default.
    """

    def __init__(self, spec: dict):
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        options = [spec.get("normalizer"), split.get("add_prefix_space"), model.get("dropout"), model.get("ignore_merges"), model.get("end_of_word_suffix"), model.get("continuing_subword_prefix")]
        options += [token[k] for token in spec.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip", "normalized")]
        if not plain or any(options):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        byte = _byte_letters()
        self.added = [token["content"].encode() for token in spec.get("added_tokens", [])]
        names = [t for t in model["vocab"] if t.encode() not in self.added]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        in_bytes = lambda text: bytes(byte[c] for c in text)
        self.vocabulary = [in_bytes(t) for t in names]
        self.merges = [(in_bytes(a), in_bytes(b)) for a, b in merges]
        self.kinds = _kinds_of_characters()
        self.pieces: PieceCounter | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pieces": None}  # tasks build their own

    def _added_places(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where added tokens stand in the texts, leftmost first, none across two texts."""
        if not self.added:
            return []
        text = data.tobytes()
        if not any(token in text for token in self.added):
            return []
        places = []
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            while found := [(at, -len(t)) for t in self.added if (at := text.find(t, begin, end)) >= 0]:
                at, length = min(found)
                begin = at - length
                places.append((at, begin))
        return places

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each UTF-8 text between neighbouring ``offsets`` of ``data``."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        if self.pieces is None:
            self.pieces = PieceCounter(self.vocabulary, self.merges)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at_byte = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = self.kinds[points]
        added = self._added_places(data, offsets)
        firsts = np.unique(np.concatenate([offsets, np.array(added, np.int64).ravel()]))
        kinds[np.searchsorted(at_byte, firsts[firsts < len(data)])] += FIRST
        cuts = np.zeros(len(data) + 1, bool)
        cuts[at_byte[split_cuts(kinds)]] = True
        cuts[-1] = True
        for begin, end in added:
            cuts[begin + 1 : end] = False
        bounds = np.flatnonzero(cuts)
        codes, parts, part_offsets = distinct_parts(data, bounds)
        tokens = self.pieces.counts(parts, part_offsets)[codes]
        if added:
            tokens[np.searchsorted(bounds, [begin for begin, _ in added])] = 1
        return per_row(tokens, bounds[:-1], offsets)


def load_counter(path: str) -> ByteBpeCounter:
    """Compile the tokenizer in a ``tokenizers`` JSON file that this process can read."""
    with open(path, encoding="utf-8") as file:
        return ByteBpeCounter(json.load(file))


def token_count(text: str | Column, counter: ByteBpeCounter) -> Column:
    """Number of tokens (long) of a text column; null and empty texts have none."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [counter.counts(data, offsets) for data, offsets in text_slices(texts)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return count.asNondeterministic()(text)  # keeps Spark from running it twice in one query


def count_tokens(docs: DataFrame, counter: ByteBpeCounter, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of each text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Returns one row per input row, repeated rows and null ids included:
    ``doc_id, n_bytes, n_tokens, over_limit``.  Other columns are not read.
    """
    size = F.coalesce(F.octet_length(text_col).cast("long"), F.lit(0).cast("long"))
    counted = docs.select(F.col(id_col).alias("doc_id"), size.alias("n_bytes"), token_count(text_col, counter).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
