"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass over the matches
tracks only the best score and its token count, so no lattice or backtracking is needed.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.tasks import map_texts

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest piece score.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)
# Approximate memory limit for each task's cache of per-word token counts.
_MEMO_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation.

    Tie-breaking matches SentencePiece and the ``tokenizers`` library: among equally scored segmentations of a
    prefix, the one with the longest final piece is chosen. Scores are summed in double precision, as in
    ``tokenizers``. With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as a single token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        if not scores:
            raise ValueError("the vocabulary has no pieces")
        self._normalize = normalize
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        # If no piece spans a word boundary, each distinct word only needs to be segmented once.
        self._splitter = (
            _WORD_PATTERN
            if SPACE_MARKER in scores and all(map(_WORD_PATTERN.fullmatch, scores))
            else _WHOLE_TEXT_PATTERN
        )
        self._memo: dict[str, int] = {}
        self._memo_bytes = 0

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramCounter":
        """Build a counter from the pieces, scores and normaliser of a SentencePiece model file.

        A BPE model is also read as a unigram vocabulary, so its counts reflect the highest-scoring
        segmentation rather than the BPE merges.
        """
        model = SentencePieceProcessor(model_file=str(path))
        piece_ids = range(model.get_piece_size())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_token_checks)
        }
        return cls(
            scores,
            any(map(model.is_byte, piece_ids)),
            lambda text: model.normalize(text),
        )

    def count(self, texts: Iterable[str]) -> list[int]:
        """Return the number of tokens in each text."""
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        words_by_text = [
            self._splitter.findall(self._normalize(text)) for text in texts
        ]
        for word in set().union(*words_by_text).difference(self._memo):
            self._memo[word] = self._viterbi(word)
            self._memo_bytes += 2 * len(word) + _BYTES_PER_ENTRY
        return [sum(map(self._memo.__getitem__, words)) for words in words_by_text]

    def _viterbi(self, word: str) -> int:
        best_scores = [0.0] + [float("-inf")] * len(word)
        token_counts = [0] * (len(word) + 1)
        last_unknown_end = None
        # Matches are ordered by end index, then longest first.
        matches = self._matcher.iter(word)
        no_match = (-1, (0, 0.0))
        match_end, (piece_length, score) = next(matches, no_match)
        for end, character in enumerate(word, start=1):
            is_known = False
            while match_end + 1 == end:
                if (
                    path_score := best_scores[end - piece_length] + score
                ) > best_scores[end]:
                    best_scores[end], token_counts[end] = (
                        path_score,
                        token_counts[end - piece_length] + 1,
                    )
                is_known = piece_length == 1
                match_end, (piece_length, score) = next(matches, no_match)
            if (
                not is_known
                and (path_score := best_scores[end - 1] + self._unknown_score)
                > best_scores[end]
            ):
                added_tokens = (
                    len(character.encode())
                    if self._byte_fallback
                    else last_unknown_end != end - 1
                )
                best_scores[end], token_counts[end], last_unknown_end = (
                    path_score,
                    token_counts[end - 1] + added_tokens,
                    end,
                )
        return token_counts[-1]


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``n_tokens``, the token count of its full ``text``.

    Null or empty texts have 0 tokens, and BOS/EOS tokens are not counted. Duplicate rows are preserved.
    Other columns are ignored, and empty input returns an empty result.
    """

    def count_chunk_tokens(texts: pa.Array) -> list[list[int]]:
        return [counter.count(texts.to_pylist())]

    return map_texts(docs, keep, count_chunk_tokens, "n_tokens long")
