"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (van Antwerpen
and Neubeck, 2024). Of all tokens that end a prefix, exactly one is therefore compatible with the last
token of the preceding prefix. The table of these last tokens represents the encoding of every prefix, is
built in linear time, and remains valid when bytes are appended or later bytes change.
"""

from array import array
from base64 import b64decode
from collections.abc import Sequence
from itertools import accumulate, filterfalse
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyworks.llm.tasks import map_texts

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Each match (piece) is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate memory limit, in bytes, for each task's cache of encoded pieces.
_MEMO_BYTES = 64 << 20
_BYTES_PER_ENTRY = 160
# Maximum number of entries in each task's token-pair compatibility cache.
_MEMO_PAIRS = 1 << 18


class BytePairCodec:
    """BPE encoder and decoder for a list of tokens in merge order. A token's id is its index in the list."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = list(tokens)
        self._longest = max(map(len, self.tokens), default=0)
        self._splitter = regex.compile(pattern)
        self._too_new = _find_unsupported_characters()
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._matcher = ahocorasick.Automaton()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0
        self._verdicts: dict[int, bool] = {}
        ids = {token: rank for rank, token in enumerate(self.tokens) if token}
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        for token, rank in ids.items():
            if len(token) > 1:
                self._add_merge(token, rank, ids)
            self._matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self._matcher.make_automaton()
        self._token_array = pa.array(self.tokens, pa.binary())

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        by_rank = {int(rank): b64decode(token) for token, rank in lines}
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank, default=-1) + 1)],
            pattern,
        )

    def extend(self, last_tokens: list[int], data: bytes) -> None:
        """Extend the prefix table in place so that ``last_tokens[i]`` is the last token of ``data[: i + 1]``."""
        n_filled = len(last_tokens)
        pair_cache = self._verdicts
        vocab_size = len(self.tokens)
        for end, (token, size) in self._matcher.iter(
            data.decode("latin-1"), max(0, n_filled - self._longest)
        ):
            if end == n_filled:
                is_valid = size > end or pair_cache.get(
                    last_tokens[end - size] * vocab_size + token
                )
                if is_valid or (
                    is_valid is None and self._judge(last_tokens[end - size], token)
                ):
                    last_tokens.append(token)
                    n_filled += 1

    def read_off(self, last_tokens: list[int]) -> list[int]:
        """Backtrack through a prefix table and return the token ids of its longest prefix."""
        ids = []
        end = len(last_tokens)
        tokens = self.tokens
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        # Frequent pieces tend to be cached early, so evict the newest entries first.
        while self._memo_bytes > _MEMO_BYTES:
            piece, packed_ids = self._memo.popitem()
            self._memo_bytes -= len(piece.encode()) + len(packed_ids) + _BYTES_PER_ENTRY
        pretokenized = [
            self._splitter.findall(text, concurrent=False) for text in texts
        ]
        unique_pieces = set().union(*pretokenized)
        if not self._too_new.isdisjoint(
            "".join(filterfalse(str.isascii, unique_pieces))
        ):
            pretokenized = self._split_without_new_characters(texts)
            unique_pieces = set().union(*pretokenized)
        self._learn(unique_pieces.difference(self._memo))
        encoded = [
            b"".join(map(self._memo.__getitem__, pieces)) for pieces in pretokenized
        ]
        ids = np.frombuffer(b"".join(encoded), np.intc)
        offsets = np.cumsum([0, *map(len, encoded)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if the list is null or contains a null or unknown id."""
        in_vocab = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.tokens))
        )
        tokens = self._token_array.take(pc.if_else(in_vocab, ids.values, None))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, tokens), pa.scalar(b"")
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def edit(self, ids: list[int], start: int, end: int, replacement: str) -> list[int]:
        """Return a text's token ids after replacing the code points in ``[start, end)``.

        Only the words around the edit are re-encoded: the standard pattern always splits before a space
        that follows a non-whitespace character, so tokens outside two such boundaries are unchanged.
        """
        offsets = list(
            accumulate((len(self.tokens[token]) for token in ids), initial=0)
        )
        data = b"".join(self.tokens[token] for token in ids)
        text = data.decode()
        start_byte, end_byte = (
            len(text[: max(0, start, position)].encode()) for position in (start, end)
        )

        def is_boundary(index: int) -> bool:
            offset = offsets[index]
            prev_char = data[max(0, offset - 4) : offset].decode(errors="ignore")[-1:]
            return (
                self._splitter.pattern == SPLIT_PATTERN
                and data[offset] == ord(" ")
                and not prev_char.isspace()
            )

        candidates = range(1, len(ids))
        first = next(
            (
                index
                for index in reversed(candidates)
                if offsets[index] < start_byte and is_boundary(index)
            ),
            0,
        )
        last = next(
            (
                index
                for index in candidates
                if offsets[index] > end_byte and is_boundary(index)
            ),
            len(ids),
        )
        segment = (
            data[offsets[first] : start_byte].decode()
            + replacement
            + data[end_byte : offsets[last]].decode()
        )
        return ids[:first] + self.encode([segment]).values.to_pylist() + ids[last:]

    def _split_without_new_characters(self, texts: Sequence[str]) -> list[list[str]]:
        mask_table = dict.fromkeys(map(ord, self._too_new), "?")
        match_iters = (
            self._splitter.finditer(text.translate(mask_table)) for text in texts
        )
        return [
            [text[slice(*m.span())] for m in matches]
            for text, matches in zip(texts, match_iters, strict=True)
        ]

    def _learn(self, pieces: set[str]) -> None:
        """Encode and cache new pieces in sorted order, reusing the table for prefixes that adjacent pieces share."""
        last_tokens, previous = [], b""
        for piece in sorted(pieces):
            data = piece.encode()
            del last_tokens[len(commonprefix((previous, data))) :]
            self.extend(last_tokens, data)
            self._memo[piece] = ids = array("i", self.read_off(last_tokens)).tobytes()
            self._memo_bytes += len(data) + len(ids) + _BYTES_PER_ENTRY
            previous = data

    def _add_merge(self, token: bytes, rank: int, ids: dict[bytes, int]) -> None:
        """Register the merge rule for ``token``: the pair that earlier merges produce from its bytes."""
        for split_index in range(1, len(token)):
            pair = ids.get(token[:split_index]), ids.get(token[split_index:])
            both_exist = None not in pair and all(
                half in self._halves or len(self.tokens[half]) == 1 for half in pair
            )
            if both_exist and self._can_follow(*pair):
                self._halves[rank], self._merges[pair] = pair, rank
                return
        raise ValueError(f"token {rank} is not a merge of two earlier tokens")

    def _judge(self, left: int, right: int) -> bool:
        """Check whether ``right`` can follow ``left`` and cache the result."""
        if len(self._verdicts) >= _MEMO_PAIRS:
            self._verdicts.clear()
        self._verdicts[left * len(self.tokens) + right] = is_compatible = (
            self._can_follow(left, right)
        )
        return is_compatible

    def _can_follow(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated bytes of two tokens as those same two tokens.

        Their merges are undone in reverse order. The pair is incompatible if, at any step, the tokens at the
        boundary have a merge that would have applied earlier. For equal ranks, the leftmost merge applies first.
        """
        halves = self._halves
        rank_limit = len(self.tokens)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left in halves and (left > right or right not in halves):
                rank_limit, left = left, halves[left][1]
            elif right in halves:
                rank_limit, right = right + 1, halves[right][0]
            else:
                return True
        return False


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and token ``ids`` of each row, plus ``decoded`` bytes if ``round_trip`` is set.

    A null or empty ``text`` produces no ids, and special tokens are treated as ordinary text. Texts and
    words are never truncated. Duplicate rows are preserved, other columns are ignored, and empty input
    gives empty output.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts.to_pylist())
        return [ids, codec.decode(ids)] if round_trip else [ids]

    return map_texts(
        docs,
        keep,
        encode_batch,
        "ids array<int>, decoded binary" if round_trip else "ids array<int>",
    )


def decoded(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token ids to bytes, or to null if the array is null or contains a null or unknown id."""

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return decode(ids)


def apply_text_edit(
    ids: Column | str,
    start: Column,
    end: Column,
    replacement: Column,
    codec: BytePairCodec,
) -> Column:
    """Apply a text edit to a column of token ids using ``BytePairCodec.edit``.

    A ``start`` at or beyond the end of the text appends. If any edit argument is null, the ids are unchanged.
    """

    @arrow_udf("array<int>")
    def edit(
        id_lists: pa.Array, starts: pa.Array, ends: pa.Array, texts: pa.Array
    ) -> pa.Array:
        edits = (
            [value.as_py() for value in row]
            for row in zip(id_lists, starts, ends, texts, strict=True)
        )
        return pa.array(
            (row[0] if None in row else codec.edit(*row) for row in edits),
            pa.list_(pa.int32()),
        )

    return edit(ids, start, end, replacement)


def _find_unsupported_characters() -> frozenset[str]:
    """Return the letters and numbers known to ``regex`` but not to Unicode 16, which tiktoken and Arrow use."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )
