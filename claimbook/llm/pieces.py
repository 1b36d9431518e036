"""SentencePiece encoding with unigram Viterbi search (Kudo, 2018), and decoding.

Texts are split at byte boundaries that no piece can span. Each block's segments are deduplicated
and encoded in one vectorized search, and the results are mapped back to every occurrence. No
shuffle is required.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.arrays import (
    make_blockwise_udf,
    from_byte_buffer,
    run_start_mask,
    to_list_array,
    segment_offsets,
    segment_ids,
    ranges,
    to_byte_buffer,
    split_at,
    segment_sums,
)
from claimbook.llm.corpus import to_keyed_docs, unnest_row
from claimbook.llm.tokenizer_files import read_tokenizer_file
from claimbook.llm.trie import DoubleArrayTrie
from claimbook.scaling.evaluation import with_pushdown_barrier

WHITESPACE_MARKER = "▁"
# Decoded text of the unknown piece, and its penalty relative to the minimum score.
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_ENCODE_BLOCK_BYTES = 2**19
_DECODE_BLOCK_TOKENS = 2**19


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed for search, with whitespace markers stored as spaces.

    ``joined`` flags each byte pair that can occur within a piece or a UTF-8 character.
    ``normalizer`` holds the serialized model if its normalization does more than escape spaces.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    joined: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    adds_prefix: bool
    normalizer: bytes | None

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece .model file.

        Unigram scores are already log probabilities. BPE models store merge ranks instead, which
        are converted to log probabilities using Zipf's law. Their pieces and IDs are preserved,
        but the segmentation may differ from the one BPE merging produces.
        """
        model_proto = read_tokenizer_file(path)
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        surfaces = [_piece_to_bytes(model, piece_id) for piece_id in ids]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]

        scores = np.zeros(len(ids))
        scores[normal_ids] = _to_log_probabilities(
            np.array([model.get_score(piece_id) for piece_id in normal_ids])
        )
        scores[model.unk_id()] = scores.min() - _UNKNOWN_PENALTY
        can_span = np.zeros((256, 256), bool)
        can_span[:, 0x80:0xC0] = True
        for piece_id in normal_ids:
            can_span[list(surfaces[piece_id][:-1]), list(surfaces[piece_id][1:])] = True
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        adds_prefix = model.normalize("a").startswith(WHITESPACE_MARKER)
        sample = (
            "  "
            + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)]))
            + "  "
        )
        escaped_sample = (" " * adds_prefix + sample).replace(" ", WHITESPACE_MARKER)
        return cls(
            DoubleArrayTrie.build(
                {surfaces[piece_id]: piece_id for piece_id in normal_ids}
            ),
            scores,
            pa.array(surfaces, pa.binary()),
            can_span.ravel(),
            model.unk_id(),
            np.array(byte_ids, np.int32) if all(map(model.is_byte, byte_ids)) else None,
            adds_prefix,
            None if model.normalize(sample) == escaped_sample else model_proto,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(self._normalized(texts))
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        segments = split_at(data, offsets, ~self.joined[byte_pairs])
        ids, token_counts = self._best_paths(*to_byte_buffer(segments.vocabulary))
        token_ids = to_list_array(ids, token_counts).take(segments.ids).flatten()
        return to_list_array(
            token_ids, segment_sums(token_counts[segments.ids], segments.per_text)
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        data, offsets = to_byte_buffer(self.surfaces.take(valid_ids))
        texts = from_byte_buffer(
            data, offsets[segment_offsets(pc.list_value_length(sequences).to_numpy())]
        )
        if self.adds_prefix:
            without_prefix = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)
        return texts.cast(pa.binary())

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.normalizer)

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            normalized = pa.array(
                map(self._library.normalize, texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(normalized, WHITESPACE_MARKER, " ")
        if not self.adds_prefix:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each edge's start, end, piece ID and depth (offset in its segment), sorted by depth."""
        segment_idx = segment_ids(np.diff(offsets))
        char_starts = np.flatnonzero((data < 0x80) | (data >= 0xC0)).astype(np.int32)
        start, end, piece_ids = self.trie.prefixes(
            data, char_starts, offsets[1:][segment_idx[char_starts]]
        )

        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_starts] = np.append(char_starts[1:], len(data))[
            : len(char_starts)
        ]
        is_unknown = char_ends > 0
        is_unknown[start[end == char_ends[start]]] = False
        unknown_starts = np.flatnonzero(is_unknown).astype(np.int32)
        start, end = np.append(start, unknown_starts), np.append(
            end, char_ends[unknown_starts]
        )
        piece_ids = np.append(
            piece_ids, np.full(len(unknown_starts), self.unknown_id, np.int32)
        )

        byte_depths = ranges(0, np.diff(offsets))
        depth = byte_depths.astype(np.min_scalar_type(byte_depths.max(initial=0)))[
            start
        ]
        order = np.argsort(depth, kind="stable")
        return [column[order] for column in (start, end, piece_ids, depth)]

    def _best_paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all Viterbi paths and the token count per segment."""
        start, end, piece_ids, depth = self._lattice(data, offsets)
        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        depth_offsets = [*np.flatnonzero(run_start_mask(depth)).tolist(), len(depth)]
        # Edges at the same depth have distinct end positions, so they can be relaxed in one step.
        for lo, hi in zip(depth_offsets, depth_offsets[1:]):
            path_scores = self.scores[piece_ids[lo:hi]] + (
                best_scores[start[lo:hi]] if lo else 0
            )
            improved = np.flatnonzero(path_scores > best_scores[end[lo:hi]])
            targets = end[lo + improved]
            best_scores[targets], backpointers[targets] = (
                path_scores[improved],
                lo + improved,
            )

        on_path = np.zeros(len(data) + 1, bool)
        positions = offsets[1:]
        while len(positions):
            on_path[positions] = True
            edges = backpointers[positions]
            positions = start[edges[depth[edges] > 0]]
        path = backpointers[on_path]

        ids = piece_ids[path]
        token_counts = np.ones(len(path), np.int64)
        if self.byte_ids is not None:
            is_unknown = ids == self.unknown_id
            token_counts[is_unknown] = (end[path] - start[path])[is_unknown]
            ids = np.repeat(ids, token_counts)
            fallback_bytes = data[
                ranges(start[path][is_unknown], token_counts[is_unknown])
            ]
            ids[ids == self.unknown_id] = self.byte_ids[fallback_bytes]
        return ids, segment_sums(
            token_counts, segment_sums(on_path[1:], np.diff(offsets))
        )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, the most likely tokenization of each full text, and its length ``n_tokens``.

    Out-of-vocabulary characters fall back to their UTF-8 bytes, or to the unknown piece if the
    model has no byte pieces. A literal whitespace marker in the text is handled the same way, which
    distinguishes it from a space. No BOS or EOS token is added, and ties between paths are broken
    in favour of the longer last piece. Null or empty text produces no tokens. Rows are encoded
    independently, so duplicates and null IDs need no special handling. Empty input returns an
    empty DataFrame.
    """
    encode_udf = make_blockwise_udf(model.encode, "array<int>", _ENCODE_BLOCK_BYTES)
    encoded = with_pushdown_barrier(
        to_keyed_docs(docs), ids=encode_udf(F.make_valid_utf8("text"))
    )
    return unnest_row(
        encoded, token_ids=F.col("ids"), n_tokens=F.size("ids").cast("long")
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded_text`` column.

    Whitespace markers become spaces, and the prefix space added during encoding is stripped.
    Control pieces are dropped, null and unknown IDs decode to a double question mark, and invalid
    UTF-8 is replaced with U+FFFD. A null or empty array decodes to an empty string.
    """
    decode_udf = make_blockwise_udf(model.decode, "binary", _DECODE_BLOCK_TOKENS)
    decoded_bytes = decode_udf(
        F.coalesce("row.token_ids", F.array().cast("array<int>"))
    )
    nested = df.select(F.struct("*").alias("row"))
    return unnest_row(
        nested, decoded_text=F.make_valid_utf8(decoded_bytes.cast("string"))
    )


def _piece_to_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    """Return the bytes that a piece decodes to."""
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id):
        return b""
    if model.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    return piece.replace(WHITESPACE_MARKER, " ").encode()


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert ranks (all-integer scores) to log probabilities; return other scores unchanged."""
    if (scores != scores.round()).any():
        return scores
    zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(zipf_weights / zipf_weights.sum())
