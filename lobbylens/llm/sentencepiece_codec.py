"""Encode texts to SentencePiece BPE ids, and ids back to text, in vectorised merge rounds.

A text is cut into segments that no piece of the vocabulary spans: a word with the spaces before it.
All new segments of an Arrow batch lie in one flat numpy array of symbols. In every round each segment
finds its best-ranked neighbouring pair and merges its leftmost occurrence; all occurrences at once
where no merge can give a pair of equal or better rank. Merged symbols are compacted away, and segments
without a pair leave. This gives exactly the ids of the sentencepiece library for BPE models with byte
fallback and without text normalisation.

Null and empty texts have no ids and decode to an empty text; an empty table gives an empty result. Very long
texts are encoded whole: long runs without a word boundary are cut where no piece of the vocabulary can join them.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table

SPACE = "▁"
NO_RANK = np.iinfo(np.int32).max
KNOWN_SEGMENTS = 1_000_000
LONG_SEGMENT = 200
MODEL_FILE = "piece_bpe_32k.model"

codecs.register_error("one_by_one", lambda e: ("�", e.start + 1))


def load_vocabulary(model_path: str) -> dict:
    """Pieces, scores and kinds of a model file, as plain values that can be sent to executors."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    if model.normalize(" Ａ \n") != f"{SPACE}{SPACE}Ａ{SPACE}\n":
        raise ValueError("only models without text normalisation and with a leading space mark are supported")
    ids = range(model.get_piece_size())
    return {
        "pieces": [model.id_to_piece(i) for i in ids],
        "scores": [model.get_score(i) for i in ids],
        "control": [i for i in ids if model.is_control(i)],
        "unknown": model.unk_id(),
        "bytes": [i for i in ids if model.is_byte(i)],
    }


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Codec:
    """Encodes and decodes with one vocabulary; remembers a bounded number of segments."""

    def __init__(self, vocabulary: dict):
        pieces = vocabulary["pieces"]
        special = {*vocabulary["control"], *vocabulary["bytes"], vocabulary["unknown"]}
        if len(vocabulary["bytes"]) != 256:
            raise ValueError("the model has no byte fallback")
        self.byte_ids = np.array(vocabulary["bytes"], np.int32)
        normal = {p: i for i, p in enumerate(pieces) if i not in special}
        symbols = dict(normal)
        for c in sorted({c for p in normal for c in p}):
            symbols.setdefault(c, len(pieces) + len(symbols))
        self.n_symbols = max(symbols.values()) + 1

        order = {s: r for r, s in enumerate(sorted({vocabulary["scores"][i] for i in normal.values()}, reverse=True))}
        rank = np.full(self.n_symbols, NO_RANK, np.int32)
        ranked = np.array([order[vocabulary["scores"][i]] for i in normal.values()], np.int32)
        rank[list(normal.values())] = ranked
        pairs = {}
        for piece, i in normal.items():
            for k in range(1, len(piece)):
                if piece[:k] in symbols and piece[k:] in symbols:
                    pairs[symbols[piece[:k]] * self.n_symbols + symbols[piece[k:]]] = i
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys, self.pair_merged = keys, np.array([pairs[k] for k in keys.tolist()], np.int32)
        self.rank = rank

        # After such a merge the next pair to merge may touch the new symbol; see ``_in_turn``.
        left, right = keys // self.n_symbols, keys % self.n_symbols
        self.may_go_first = np.zeros(self.n_symbols, bool)
        for side in (left, right):
            self.may_go_first[side[rank[self.pair_merged] <= rank[side]]] = True
        shared = np.bincount(ranked)[ranked] > 1
        self.may_go_first[np.array(list(normal.values()))[shared]] = True

        points = {ord(s): i for s, i in symbols.items() if len(s) == 1}
        self.points = np.array(sorted(points), np.int64)
        self.point_symbols = np.array([points[c] for c in self.points.tolist()], np.int64)

        spans_space = any(SPACE in p.lstrip(SPACE) for p in normal)
        spans_line = any("\n" in p and len(p) > 1 for p in normal)
        self.segments = re.compile(
            "(?s:.+)" if spans_space else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if spans_line else f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        )

        self.short_pieces = {p for p in normal if len(p) == 2}
        self.triples = {p[k : k + 3] for p in normal for k in range(len(p) - 2)}

        self._forget()
        if not spans_space and (settled := self._settled_spaces(normal)):
            self.segments = re.compile(f"{SPACE}{{{settled}}}(?={SPACE})|{self.segments.pattern}")

        texts = [b"" if i in vocabulary["control"] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        texts[vocabulary["unknown"]] = " ⁇ ".encode()
        for value, i in enumerate(vocabulary["bytes"]):
            texts[i] = bytes([value])
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_lengths = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids = np.zeros(0, np.int32)
        self.known_lengths = np.zeros(0, np.int64)

    def _settled_spaces(self, normal: dict[str, int]) -> int:
        """After how many spaces a longer run of them can be cut, or 0.

        If all pieces of spaces rank last and equal, a run is merged from its left end, until a piece is reached that
        takes nothing more. What follows it then merges as if it stood alone, so a long run costs no more than short ones.
        """
        runs = {len(p): i for p, i in normal.items() if not p.strip(SPACE)}
        if len(runs) < 2 or any(p.startswith(SPACE * 2) and p.strip(SPACE) for p in normal):
            return 0
        if {int(self.rank[i]) for n, i in runs.items() if n > 1} != {int(self.rank[[*normal.values()]].max())}:
            return 0
        left: list[int] = []
        for _ in range(2 * max(runs)):
            left.append(1)
            while len(left) > 1 and left[-2] + left[-1] in runs:
                left[-2:] = [left[-2] + left[-1]]
            if left == [max(runs)]:
                return max(runs)
        return 0

    def _cut(self, text: str) -> list[str]:
        """Segments of a text. Long ones, such as encoded data, are also cut between characters that no piece can join."""
        cut = self.segments.findall(text)
        if len(text) <= LONG_SEGMENT or max(map(len, cut)) <= LONG_SEGMENT:
            return cut
        parts = []
        for s in cut:
            start = 0
            for i in range(len(s) - 1) if len(s) > LONG_SEGMENT else ():
                if s[i : i + 2] not in self.short_pieces and s[i : i + 3] not in self.triples and s[i - 1 : i + 2] not in self.triples:
                    parts.append(s[start : i + 1])
                    start = i + 1
            parts.append(s[start:])
        return parts

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges to, or -1."""
        key = np.where((left < 0) | (right < 0), -1, left * self.n_symbols + right)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_merged[at], -1)

    def _in_turn(self, hit: np.ndarray, symbol: np.ndarray, segment: np.ndarray, merged: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Which merges of a round can be made at once: in each segment all up to the first whose new symbol
        forms a pair of equal or better rank with a neighbour, as that pair comes next.
        """
        risky = np.flatnonzero(self.may_go_first[merged[hit]])
        if not len(risky):
            return np.ones(len(hit), bool)
        at, new = hit[risky], merged[hit[risky]]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbol) - 1)
        follows = (risky > 0) & (hit[risky - 1] == at - 2)  # the left neighbour is itself new
        left = np.where(follows, merged[hit[risky - 1]], symbol[before])
        next_first = np.zeros(len(hit), bool)
        for inside, pair in (
            ((at > 0) & (segment[before] == segment[at]), self._merged(left, new)),
            ((at + 2 < len(symbol)) & (segment[after] == segment[at]), self._merged(new, symbol[after])),
        ):
            next_first[risky] |= inside & (pair >= 0) & (self.rank[pair] <= rank[at])
        stops = np.cumsum(next_first) - next_first
        start = np.append(True, segment[hit[1:]] != segment[hit[:-1]])
        return stops == stops[np.maximum.accumulate(np.where(start, np.arange(len(hit)), 0))]

    def encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments in one array, and the number of ids of each. No segment is empty."""
        char = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        at = np.minimum(np.searchsorted(self.points, char), len(self.points) - 1)
        symbol = np.where(self.points[at] == char, self.point_symbols[at], -1 - char)
        segment = np.repeat(np.arange(len(segments)), lengths)
        done = []
        place = np.arange(len(symbol))  # orders the symbols that are done
        while len(symbol):
            inside = segment[:-1] == segment[1:]
            merged = np.append(np.where(inside, self._merged(symbol[:-1], symbol[1:]), -1), -1)
            rank = np.where(merged >= 0, self.rank[merged], NO_RANK)
            starts = np.flatnonzero(np.append(True, ~inside))
            sizes = np.diff(np.append(starts, len(symbol)))
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best < NO_RANK, sizes)
            if not going.all():
                done.append((place[~going], segment[~going], symbol[~going]))
                place, segment, symbol, merged, rank = (x[going] for x in (place, segment, symbol, merged, rank))
                if not len(symbol):
                    break
                sizes, best = sizes[best < NO_RANK], best[best < NO_RANK]
            hit = np.flatnonzero(rank == np.repeat(best, sizes))
            first = np.append(True, segment[hit[1:]] != segment[hit[:-1]])
            new_run = first | np.append(True, np.diff(hit) != 1)
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            alternate = (np.arange(len(hit)) - run_start) % 2 == 0
            hit = hit[alternate]
            hit = hit[self._in_turn(hit, symbol, segment, merged, rank)]
            symbol[hit] = merged[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            place, segment, symbol = place[keep], segment[keep], symbol[keep]
        place, segment, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(place, kind="stable")
        return self._with_bytes(segment[order], symbol[order], len(segments))

    def _with_bytes(self, segment: np.ndarray, symbol: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters that are no piece by the ids of their bytes."""
        lone = np.flatnonzero((symbol < 0) | (symbol >= len(self.text_lengths)))
        if len(lone):
            by_symbol = dict(zip(self.point_symbols.tolist(), self.points.tolist(), strict=True))
            encoded = [chr(-1 - s if s < 0 else by_symbol[s]).encode("utf-8", "surrogatepass") for s in symbol[lone].tolist()]
            sizes = np.ones(len(symbol), np.int64)
            sizes[lone] = [len(b) for b in encoded]
            is_lone = np.zeros(len(symbol), bool)
            is_lone[lone] = True
            symbol, segment, is_lone = (np.repeat(x, sizes) for x in (symbol, segment, is_lone))
            symbol[is_lone] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return symbol.astype(np.int32), np.bincount(segment, minlength=n)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.known) > KNOWN_SEGMENTS:
            self._forget()
        before, known = len(self.known), self.known
        number, per_text = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                cut = self._cut(SPACE + text.replace(" ", SPACE))
                per_text[i] = len(cut)
                number += [known.setdefault(s, len(known)) for s in cut]
        if len(known) > before:
            ids, lengths = self.encode_segments(list(known)[before:])
            self.known_ids = np.concatenate([self.known_ids, ids])
            self.known_lengths = np.concatenate([self.known_lengths, lengths])
        number = np.array(number, np.int64)
        starts = np.cumsum(self.known_lengths) - self.known_lengths
        lengths = self.known_lengths[number]
        ids = self.known_ids[_ranges(starts[number], lengths)]
        sums = np.append(0, np.cumsum(lengths))
        ends = np.cumsum(per_text)
        return ids, sums[ends] - sums[ends - per_text]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The text of each run of ids. One space at the very start is the mark that encoding adds, and goes."""
        size = self.text_lengths[ids]
        data = self.text_bytes[_ranges(self.text_starts[ids], size)].tobytes()
        sums = np.append(0, np.cumsum(size))
        ends = np.cumsum(lengths)
        out = []
        for a, b in zip(sums[ends - lengths].tolist(), sums[ends].tolist(), strict=True):
            out.append(data[a + (data[a:a + 1] == b" " and b > a) : b].decode("utf-8", "one_by_one"))
        return out


def _slices(batch: pa.RecordBatch, column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text, so that memory doesn't follow the text lengths."""
    import pyarrow.compute as pc

    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` (array of int) and ``decoded`` (the text that these ids give) to each row.

    The model file is read once, by the caller; the vocabulary travels with the tasks. Columns of
    ``docs`` that are named ``ids`` or ``decoded`` are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(model_path))
    docs = docs.drop("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for whole in batches:
            for batch in _slices(whole, text):
                ids, lengths = codec.encode(batch.column(text).to_pylist())
                offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
                decoded = pa.array(codec.decode(ids, lengths), pa.string())
                columns = [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), decoded]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "ids", "decoded"])

    schema = docs.select("*", F.lit(None).cast("array<int>").alias("ids"), F.lit(None).cast("string").alias("decoded")).schema
    return docs.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them."""
    encoded = encode_documents(docs.select("doc_id", "text"), model_path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents, with the model in the folder that TOKENIZER_DIR names."""
    return token_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
