"""Random but reproducible segmentations of texts into SentencePiece tokens.

All ways to write a word with pieces of the vocabulary form a lattice.  A
forward pass sums the weights of the paths to each position; a backward pass
then draws one path, piece by piece from the end, with the probability of its
weight.  The draws depend on the row's key and the position in its text only,
so a rerun gives the same tokens whatever the partitions are.

A piece weighs one over its place in the order of the model's scores, as word
frequencies fall by Zipf's law, so the method serves models whose scores are
merge ranks as well.  Pieces never reach from one word into the next, and
equal words of a batch share their forward pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.buffers import binary_array, distinct_parts, mix64, per_row, text_slices

_META = "▁"  # stands for a space in the vocabulary
_SLICE_BYTES = 1 << 21


class PieceModel:
    """Vocabulary of a SentencePiece model file, with byte pieces for what it lacks."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte pieces, so it can't write every text")
        if model.encode("A  b ", out_type=str)[0][0] != _META or model.decode(model.encode("A  b ")) != "A  b ":
            raise ValueError("the model changes texts or doesn't begin them with a space")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.weight = np.full(len(ids), -np.log(len(ids) + 2.0))
        self.weight[order] = -np.log(np.arange(len(order)) + 2.0)
        self.text = [b""] * len(ids)
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        for i in plain:
            piece = model.id_to_piece(i)
            if _META in piece[1:] and piece.strip(_META):
                raise ValueError("pieces that reach into the next word aren't supported")
            self.text[i] = piece.replace(_META, " ").encode()
        self.plain = plain
        self.next: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"next": None, "ends": None}  # tasks build their own trie

    def _build(self) -> None:
        child, ends = [{}], [-1]
        for i in self.plain:
            node = 0
            for byte in self.text[i]:
                if byte not in child[node]:
                    child[node][byte] = len(child)
                    child.append({})
                    ends.append(-1)
                node = child[node][byte]
            ends[node] = i
        self.next, self.ends = np.zeros((len(child), 256), np.int32), np.array(ends)  # no piece leads back to the root, 0
        for node, after in enumerate(child):
            self.next[node, list(after)] = list(after.values())
        self.byte_ids = np.array([self.bytes[byte] for byte in range(256)])

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, int, np.ndarray]]:
        """Every place where a piece fits inside a word: first bytes and pieces, by length."""
        lead = (data & 0xC0) != 0x80
        limit = np.repeat(offsets[1:], np.diff(offsets))
        at, found = np.flatnonzero(lead), []
        # A character without a piece of its own is written in bytes.
        char = np.append(at, len(data))
        wide, own = np.diff(char), np.zeros(len(at), bool)
        node, alive, length = np.zeros(len(at), np.int64), np.arange(len(at)), 0
        while len(alive):
            begin = at[alive]
            node = self.next.ravel().take((node << 8) + data.take(begin + length))
            length += 1
            good = node > 0
            alive, node, begin = alive[good], node[good], begin[good]
            piece = self.ends.take(node)
            fits = piece >= 0
            found.append((begin[fits], length, piece[fits]))
            own[alive[fits & (wide[alive] == length)]] = True
            more = begin + length < limit.take(begin)
            alive, node = alive[more], node[more]
        raw = np.flatnonzero(np.repeat(~own, wide)) if len(at) else np.zeros(0, np.int64)
        found.append((raw, 1, self.byte_ids[data[raw]]))
        return found

    def sample(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
        """Number of pieces of each text between ``offsets``, and the pieces of all texts."""
        if self.next is None:
            self._build()
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)  # texts begin with a space
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return np.zeros(len(keys), np.int64), np.zeros(0, np.int32)
        new = np.ones(len(data) + 1, bool)
        new[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        new[offsets] = True
        begins = np.flatnonzero(new)
        word, words, word_offsets = distinct_parts(data, begins)

        # Nodes are positions in distinct words: a word of n bytes has n + 1, so ends and beginnings stay apart.
        of = np.repeat(np.arange(len(word_offsets) - 1, dtype=np.int32), np.diff(word_offsets))
        groups = [(node := start + of.take(start), node + length, piece) for start, length, piece in self._edges(words, word_offsets)]
        zeros = word_offsets[:-1] + np.arange(len(word_offsets) - 1)
        nodes = len(words) + len(word_offsets)

        # Sort the pieces by the node where they end.  Those of one length all end at different nodes.
        free = np.zeros(nodes + 1, np.int64)
        for _, end, _ in groups:
            free[end + 1] += 1
        first = np.cumsum(free)
        free = first[:-1].copy()
        begin, piece = np.empty(first[-1], np.int32), np.empty(first[-1], np.int32)
        for start, end, ids in groups:
            at = free.take(end)
            begin[at], piece[at] = start, ids
            free[end] = at + 1
        del groups, of, free
        end = np.repeat(np.arange(nodes, dtype=np.int32), np.diff(first))
        weight = (sharpness * self.weight).take(piece)

        # Forward: pieces that begin at the same place of different words, place by place.
        place = begin - np.repeat(zeros.astype(np.int32), np.diff(word_offsets) + 1).take(begin)
        order = np.argsort(place.astype(np.uint16) if len(place) and place.max() < 1 << 16 else place, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.bincount(place))])
        starts, ends, weights = begin.take(order), end.take(order), weight.take(order)
        total = np.full(nodes, -np.inf)
        total[zeros] = 0
        for a, b in zip(steps[:-1], steps[1:]):
            total[ends[a:b]] = np.logaddexp(total.take(ends[a:b]), total.take(starts[a:b]) + weights[a:b])

        del place, order, starts, ends, weights

        # The chance of each piece at its end, summed over the end's pieces so far.
        sums = np.concatenate([[0], np.cumsum(np.exp(total.take(begin) + weight - total.take(end)))])
        reach = sums[1:] - np.repeat(sums.take(first[:-1]), np.diff(first))
        reach[first[1:][np.diff(first) > 0] - 1] = 2.0  # the last is taken if no other is

        # Backward: draw the piece that ends at each word's current node until its beginning is reached.
        row = np.searchsorted(offsets, begins[:-1], side="right") - 1
        seeds = mix64(keys.view(np.uint64))[row] + (begins[:-1] - offsets[row]).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        todo, drawn = np.argsort(word, kind="stable"), []  # equal words together, which keeps memory near
        zero, seed = zeros[word[todo]], seeds[todo]
        at = zero + np.diff(word_offsets)[word[todo]]
        while len(todo):
            chance = (mix64(seed + (at - zero).astype(np.uint64)) >> np.uint64(24)) / float(1 << 40)
            edge = first.take(at)
            later = np.flatnonzero(reach.take(edge) <= chance)
            while len(later):
                edge[later] += 1
                later = later[reach[edge[later]] <= chance[later]]
            drawn.append((todo, piece.take(edge)))
            at = begin.take(edge)
            more = np.flatnonzero(at > zero)
            todo, at, zero, seed = todo[more], at[more], zero[more], seed[more]
        counts = np.zeros(len(word), np.int64)
        for turn, (which, _) in enumerate(drawn):
            counts[which] = turn + 1
        ends, pieces = np.cumsum(counts), np.empty(counts.sum(), np.int32)
        for turn, (which, ids) in enumerate(drawn):
            pieces[ends[which] - 1 - turn] = ids
        return per_row(counts, begins[:-1], offsets), pieces

    def decode(self, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts of ``counts`` pieces each, without the space that begins them."""
        lengths = np.array([len(text) for text in self.text])
        begins, joined = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(self.text), np.uint8)
        size = lengths.take(pieces)
        to = np.concatenate([[0], np.cumsum(size)])
        data = joined.take(np.repeat(begins.take(pieces) - to[:-1], size) + np.arange(to[-1]))
        offsets = to[np.concatenate([[0], np.cumsum(counts)])]
        spaced = np.diff(offsets) > 0
        spaced[spaced] = data[offsets[:-1][spaced]] == 32
        return np.delete(data, offsets[:-1][spaced]), offsets - np.concatenate([[0], np.cumsum(spaced)])


def sample_pieces(text: str | Column, key: str | Column, model: PieceModel, sharpness: float = 1.0, seed: int = 0) -> Column:
    """A random segmentation of each text, fixed by ``key`` and ``seed``.

    Gives a struct of ``pieces``, an array of piece ids, and ``lossless``,
    whether they decode to the text.  A higher ``sharpness`` keeps closer to
    few, frequent pieces.  A null text gives null pieces and an empty one an
    empty array; both are lossless.  Rows with equal keys and texts get equal
    pieces, null keys among them.
    """

    @F.arrow_udf("struct<pieces:array<int>,lossless:boolean>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            keys, counts, pieces, same = np.asarray(keys).astype(np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], []
            for data, offsets in text_slices(texts, _SLICE_BYTES):
                own = keys[len(same) : len(same) + len(offsets) - 1]
                for result, found in zip((counts, pieces), model.sample(data, offsets, own, sharpness)):
                    result.append(found)
                again, bounds = model.decode(pieces[-1], counts[-1])
                same += pc.equal(binary_array(data, offsets), binary_array(again, bounds)).to_pylist()
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces), pa.int32()), mask=texts.is_null())
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], names=["pieces", "lossless"])

    return encode.asNondeterministic()(text, F.xxhash64(F.lit(seed), key))


def decode_pieces(pieces: str | Column, model: PieceModel) -> Column:
    """The text that an array of piece ids stands for; null for null.  Bytes that aren't UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            texts = []
            for first in range(0, len(lists), 500):
                part = lists[first : first + 500]
                data, offsets = model.decode(np.asarray(part.flatten()), np.asarray(part.value_lengths().fill_null(0)))
                texts += [text.decode(errors="replace") for text in binary_array(data, offsets).to_pylist()]
            yield pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))

    return decode.asNondeterministic()(pieces)


def encode_documents(docs: DataFrame, model: PieceModel, sharpness: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sampled pieces of each text, decoded again as a check.

    Returns one row per input row: ``doc_id, pieces, n_pieces`` and
    ``lossless``, whether decoding gives the text back.  A null text has null
    pieces, none of them, and counts as lossless.  Other columns are not read.
    """
    coded = docs.select(F.col(id_col).alias("doc_id"), sample_pieces(text_col, id_col, model, sharpness, seed).alias("coded"))
    n_pieces = F.coalesce(F.array_size("coded.pieces"), F.lit(0)).cast("long")
    return coded.select("doc_id", "coded.pieces", n_pieces.alias("n_pieces"), "coded.lossless")
