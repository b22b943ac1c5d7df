"""Worker-side ``tokenizers`` wrapper for Arrow arrays that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from costloom.llm.frames import get_worker_state
from costloom.llm.words import (
    WordCache,
    to_binary_array,
    byte_class,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

# Token id dtype in binary columns, matching the token files that training jobs memory-map.
ID_TYPE = np.dtype("<u4")

# Bytes that are never the last byte of a UTF-8 whitespace character.
_NEVER_ENDS_SPACE = rb"[^\x00-\x20\x80-\x8E\x9F\xA0\xA8\xA9\xAF]"

# The split pattern of word-level BPE files. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Limits memory use: the library holds a few hundred bytes per token during a call.
_WORDS_PER_CALL = 256


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. The content ships with the tasks, so executors need no local copy."""
    return Path(path).read_text(encoding="utf-8")


def get_codec(definition: str) -> Codec:
    """Return the worker's codec, whose word cache persists across tasks."""
    return get_worker_state(Codec, definition)


class Codec:
    """Encodes and decodes exactly like the library without truncation, padding or BOS/EOS tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_safe_cut = _build_safe_split_table(self._tokenizer)
        self._memo = WordCache(partial(_encode_words, self._tokenizer))

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._is_safe_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        cached_ids, cache_idx = self._memo.look_up(to_binary_array(data, split_offsets))
        ids, word_offsets = get_bytes_and_offsets(cached_ids.take(cache_idx))
        return (
            ids.view(ID_TYPE),
            word_offsets[split_offsets.searchsorted(text_offsets)] // ID_TYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text, keeping special tokens and skipping unknown ids."""
        if self._tokenizer.decoder is None and ids.max(initial=0) < len(self._tokens):
            tokens = self._tokens.take(ids)
            if not tokens.null_count:
                return pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, tokens), " "
                )
        sequences = (seq.tolist() for seq in np.split(ids, offsets[1:-1]))
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ]
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    chunks = [pa.array([], pa.large_binary())]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL].view(pa.large_string()).to_pylist()
        )
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(batch)
        )
        chunks.append(
            to_binary_array(np.array(encoded.ids, ID_TYPE), lengths_to_offsets(lengths))
        )
    return pa.concat_arrays(chunks)


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that can be split without changing any token.

    Splitting at a word's end is safe only if every tokenizer step is known to respect word boundaries.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizers = _get_pipeline_steps(tokenizer.pre_tokenizer, "pretokenizers")
    is_safe = (
        all(
            map(
                _is_word_local_step,
                _get_pipeline_steps(tokenizer.normalizer, "normalizers"),
            )
        )
        and any(map(_splits_words, pre_tokenizers[:1]))
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not any(
            token.single_word or token.lstrip or token.rstrip or token.normalized
            for token in added_tokens
        )
    )
    split_table = np.outer(byte_class(_NEVER_ENDS_SPACE), byte_class(rb"[ \n]"))
    split_table |= np.outer(byte_class(rb"[A-Za-z]"), byte_class(rb"[!-/:-@]"))
    for token in added_tokens:
        token_bytes = list(token.content.encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = False
    return split_table & is_safe


def _get_pipeline_steps(component: object | None, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    settings = json.loads(component.__getstate__())
    return settings.get(sequence_key, [settings])


def _is_word_local_step(step: dict) -> bool:
    collapses_whitespace = (
        step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
    )
    return step["type"] in ("NFC", "NFD", "Lowercase") or collapses_whitespace


def _splits_words(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step["use_regex"]
    keeps_matches = step.get("behavior") == "Removed" and step.get("invert", False)
    return keeps_matches and step.get("pattern") == {"Regex": _WORD_PATTERN}
