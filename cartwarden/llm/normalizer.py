"""Vectorized SentencePiece text normalization that tracks the source offset of each output byte."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cartwarden.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

SPACE = ord(" ")
SPACE_MARK = "▁"


class Aligned(NamedTuple):
    """Flattened texts in which byte ``i`` maps to the source characters starting at flat offset ``origins[i]``.

    ``ends`` holds the source end offset of each text, excluding trimmed whitespace.
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray

    def select(self, mask: np.ndarray) -> "Aligned":
        """Keep the bytes where ``mask`` is true."""
        return Aligned(
            self.data[mask],
            lengths_to_offsets(mask)[self.offsets],
            self.origins[mask],
            self.ends,
        )


class CharacterMap:
    """Compiled rewrite rules: a double-array trie of byte strings, whose leaves point into a pool of replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        # Unpack each unit's bit fields according to the Darts-clone format.
        self._labels = units & 0x800000FF
        self._has_leaf = (units >> 8 & 1).astype(bool)
        self._jumps = units >> 10 << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._pool = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._pool_ends = np.flatnonzero(self._pool == 0)

    def _longest_matches(self, text: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all characters at once; return each byte's longest match length and pool offset."""
        lengths, replacements = np.zeros((2, len(text.data)), np.int64)
        starts = np.flatnonzero(text.data & 0xC0 != 0x80)
        text_ends = text.offsets[1:][offsets_to_segment_ids(text.offsets)][starts]
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(starts):
            labels = text.data[starts + depth]
            depth += 1
            nodes = nodes ^ labels
            is_match = self._labels[nodes] == labels
            at_leaf = is_match & self._has_leaf[nodes]
            nodes = nodes ^ self._jumps[nodes]
            lengths[starts[at_leaf]], replacements[starts[at_leaf]] = (
                depth,
                self._values[nodes[at_leaf]],
            )
            is_active = is_match & (starts + depth < text_ends)
            starts = starts[is_active]
            text_ends = text_ends[is_active]
            nodes = nodes[is_active]
        return lengths, replacements

    def rewrite(self, text: Aligned) -> tuple[Aligned, np.ndarray]:
        """Apply the leftmost-longest matching rules. Also return a mask of the input bytes that map to one space."""
        lengths, replacements = self._longest_matches(text)
        selected_starts, last_end = [], 0
        match_starts = np.flatnonzero(lengths)
        for start, length in zip(
            match_starts.tolist(), lengths[match_starts].tolist(), strict=True
        ):
            if start >= last_end:
                selected_starts.append(start)
                last_end = start + length
        starts = np.array(selected_starts, np.int64)

        sources = np.arange(len(text.data))
        widths = np.ones(len(text.data), np.int64)
        widths[concat_ranges(starts, lengths[starts])] = 0
        widths[starts] = (
            self._pool_ends[np.searchsorted(self._pool_ends, replacements[starts])]
            - replacements[starts]
        )
        sources[starts] = len(text.data) + replacements[starts]
        buffer = np.concatenate([text.data, self._pool])
        is_blank = (buffer[sources] == SPACE) & (widths == 1)
        is_blank[concat_ranges(starts, lengths[starts])] = is_blank[starts].repeat(
            lengths[starts]
        )
        offsets = lengths_to_offsets(widths)[text.offsets]
        origins = np.repeat(text.origins, widths)
        return (
            Aligned(
                buffer[concat_ranges(sources, widths)], offsets, origins, text.ends
            ),
            is_blank,
        )


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization settings. The output uses a plain space wherever the model's pieces use U+2581."""

    character_map: CharacterMap | None
    squeeze_spaces: bool
    add_leading_space: bool

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Normalize flattened texts, which must be valid UTF-8."""
        origins = np.arange(len(data), dtype=np.int32)
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        for _ in range(3):
            origins[continuation_positions] = origins[continuation_positions - 1]
        text = Aligned(data, offsets, origins, offsets[1:])

        text, is_blank = (
            self.character_map.rewrite(text)
            if self.character_map
            else (text, data == SPACE)
        )
        if self.squeeze_spaces:
            text = _strip_trailing_spaces(_replace_space_marks(_collapse_spaces(text)))
            is_non_empty = np.diff(text.offsets) > 0
            non_blank_positions = np.flatnonzero(~is_blank)
            source_starts = non_blank_positions[
                np.searchsorted(non_blank_positions, offsets[:-1][is_non_empty])
            ]
        else:
            text = _replace_space_marks(text)
            is_non_empty = np.diff(offsets) > 0
            source_starts = offsets[:-1][is_non_empty]
        return (
            _add_leading_space(text, is_non_empty, source_starts)
            if self.add_leading_space
            else text
        )


def _collapse_spaces(text: Aligned) -> Aligned:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = text.data == SPACE
    after_space = np.append(True, is_space)
    after_space[text.offsets] = True
    return text.select(~(is_space & after_space[:-1]))


def _replace_space_marks(text: Aligned) -> Aligned:
    """Replace each U+2581 with a space, since the model treats them as the same character."""
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(text.data[:-2] == first_byte)
    mark_starts = mark_starts[
        (text.data[mark_starts + 1] == second_byte)
        & (text.data[mark_starts + 2] == third_byte)
    ]
    if not len(mark_starts):
        return text
    data = text.data.copy()
    keep_mask = np.ones(len(text.data), bool)
    data[mark_starts] = SPACE
    keep_mask[mark_starts + 1] = keep_mask[mark_starts + 2] = False
    return text._replace(data=data).select(keep_mask)


def _strip_trailing_spaces(text: Aligned) -> Aligned:
    non_space_cumsum = lengths_to_offsets(text.data != SPACE)
    segment_ids = offsets_to_segment_ids(text.offsets)
    is_trailing = (
        non_space_cumsum[:-1] == non_space_cumsum[text.offsets[1:]][segment_ids]
    )
    ends = text.ends.copy()
    np.minimum.at(ends, segment_ids[is_trailing], text.origins[is_trailing])
    return text._replace(ends=ends).select(~is_trailing)


def _add_leading_space(
    text: Aligned, needs_space: np.ndarray, source_starts: np.ndarray
) -> Aligned:
    positions = text.offsets[:-1][needs_space]
    data = np.insert(text.data, positions, SPACE)
    origins = np.insert(text.origins, positions, source_starts)
    return Aligned(
        data, text.offsets + lengths_to_offsets(needs_space), origins, text.ends
    )
