"""Byte-level BPE by prefix dynamic programming: exact encoding, appending, editing and decoding."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import WordIds, joined_ids, text_slices

#: Split pattern of the public byte-level vocabularies: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 60
#: Pairs of tokens whose check is remembered; bounds a worker's memory, not the result.
KNOWN_PAIRS = 1 << 18


class PrefixEncoder:
    """BPE of one piece of text from the last token of each of its byte prefixes.

    A token sequence is what merging by rank gives exactly when each pair of neighbours is: merging
    the joined bytes of both gives the two back. So every byte prefix has one valid last token, and
    it follows from those of shorter prefixes. Stored, they make appending exact and local.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: The last two parts that merging joins into each token; tokens that merging never makes are left out.
        self.halves = {t: parts for t in ranks if len(parts := self._merged(t, 2)) < 3 and b"".join(parts) in ranks}
        self.neighbours = lru_cache(KNOWN_PAIRS)(self._neighbours)

    def _merged(self, piece: bytes, least: int = 1) -> tuple[bytes, ...]:
        """Merge neighbours of least joint rank, leftmost first, down to `least` parts or until no pair is a token."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > least:
            joint, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if joint == _NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether merging the joined bytes of two tokens gives both back.

        Undo their merges, latest first. They stay apart unless, at some point, the two parts that
        touch would have merged with each other before the merge undone last.
        """
        ranks, halves, before = self.ranks, self.halves, _NEVER
        while ranks.get(left + right, _NEVER) >= before:
            made_left = ranks[left] if len(left) > 1 else -1
            made_right = ranks[right] if len(right) > 1 else -1
            if made_left > made_right:
                left, before = halves[left][1], made_left
            elif made_right >= 0:
                right, before = halves[right][0], made_right + 1
            else:
                return True
        return False

    def extend(self, last: list[bytes], text: bytes) -> list[bytes]:
        """Last tokens of all prefixes of `text`, given those of its first len(last) bytes."""
        last = list(last)
        self._solve(last, text, len(text))
        return last

    def _solve(self, last: list[bytes], text: bytes, stop: int) -> None:
        """Append the last tokens of the prefixes still missing, up to text[:stop]."""
        halves, neighbours, longest = self.halves, self.neighbours, self.longest
        for end in range(len(last) + 1, stop + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = text[start:end]
                if token in halves and (not start or neighbours(last[start - 1], token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends after byte {end}: the vocabulary lacks single bytes")

    def edit(self, text: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace text[start:end] by `new`; only prefixes that end near the edit are solved again.

        Once as many last tokens in a row as the longest token has bytes are as before, all later
        ones are, too, since each depends on no more than those.
        """
        edited = text[:start] + new + text[end:]
        solved, same = last[:start], 0
        for at in range(start, len(edited)):
            self._solve(solved, edited, at + 1)
            old = at - len(new) + (end - start)
            same = same + 1 if at >= start + len(new) and solved[at] == last[old] else 0
            if same >= self.longest:
                return edited, solved + last[old + 1 :]
        return edited, solved

    @staticmethod
    def walk(last: list[bytes]) -> list[bytes]:
        """Tokens of the whole text, read backwards from the last one."""
        found, at = [], len(last)
        while at:
            found.append(last[at - 1])
            at -= len(found[-1])
        return found[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is a token itself is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return [self.ranks[token] for token in self.walk(self.extend([], piece))]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines())}


class TextEncoder:
    """Encoding of whole texts: each match of the split pattern alone, each distinct word once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.bpe = PrefixEncoder(ranks)
        self.split = regex.compile(pattern).findall
        self.codes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pieces = WordIds(self._new_pieces)
        self.words = WordIds(self._new_words)

    def _new_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces, solved in sorted order: each goes on from the prefix it shares with the one before."""
        found, text, last = {}, b"", []
        for piece in sorted({p.encode() for p in pieces}):
            if piece in self.codes:
                found[piece] = self.codes[piece]
                continue
            same, most = 0, min(len(text), len(piece))
            while same < most and text[same] == piece[same]:
                same += 1
            text, last = piece, self.bpe.extend(last[:same], piece)
            found[piece] = b"".join([self.codes[token] for token in self.bpe.walk(last)])
        return [found[p.encode()] for p in pieces]

    def _new_words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with a space before it."""
        splits = [self.split(" " + word) for word in words]
        ids = iter(self.pieces.of([piece for pieces in splits for piece in pieces]))
        return [b"".join(islice(ids, len(pieces))) for pieces in splits]

    def _plain(self, text: str) -> bytes:
        return b"".join(self.pieces.of(self.split(text)))

    def batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text.

        A space between two other characters that are no white space always begins a match, so a
        text can be cut there and its words be encoded alone. Texts with other spaces go whole.
        """
        words = pc.split_pattern(texts, " ")
        odd = np.asarray(pc.match_substring_regex(texts, r"^[\s\pZ\pC]|[\s\pZ\pC]$|[\s\pZ\pC]{2}"), dtype=bool)
        rests = joined_ids(words, self.words.of)
        for text, strange, rest in zip(texts, odd, rests, strict=True):
            whole = text.as_py()
            if strange:
                yield np.frombuffer(self._plain(whole), dtype="<u4")
            else:
                first = whole.split(" ", 1)[0]
                skipped = len(self.words.of([first])[0]) // 4
                yield np.concatenate((np.frombuffer(self._plain(first), dtype="<u4"), rest[skipped:]))


@lru_cache(maxsize=2)
def text_encoder(ranks_text: bytes, pattern: str = PATTERN) -> TextEncoder:
    """The encoder of a rank file's content, kept for a worker's life."""
    return TextEncoder(read_ranks(ranks_text), pattern)


def token_digests(docs: DataFrame, ranks_text: bytes, id_col: str = "doc_id", text_col: str = "text", *, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, then decode the ids.

    Returns per row: `<id_col>`, `n_tokens`, `ids_sha256` (of the ids as little-endian unsigned
    32-bit numbers), `decoded_sha256` (of the decoded bytes) and, if asked for, `ids`. Null texts
    count as empty and have no tokens.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks_text)
        for batch in (part for whole in batches for part in text_slices(whole)):
            counts, ids_sha, texts_sha, all_ids = [], [], [], []
            for ids in encoder.batch(batch.column("text")):
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
                texts_sha.append(hashlib.sha256(encoder.bpe.decode(ids.tolist())).hexdigest())
                if with_ids:
                    all_ids.append(ids.astype(np.int32))
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(texts_sha)]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns, names = [*columns, pa.array(all_ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return rows.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)
