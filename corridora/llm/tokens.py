"""Tokenize full texts using a Hugging Face ``tokenizers`` file.

Token ids are packed into ``binary`` values as little-endian uint32. Spark can slice, concatenate
and checksum them without unpacking, and ``numpy.frombuffer(ids, "<u4")`` reads them.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from corridora.llm.batches import as_list, map_texts, sizes_to_offsets

TextEncoder = Callable[[pa.Array], pa.Array]

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_REMEMBERED_FRAGMENTS = 400_000
_MAX_CACHED_LENGTH = 40
_FRAGMENTS_PER_CALL = 200

# UTF-8 byte classes. A byte of class _WIDE or higher always starts a non-whitespace character.
_UNKNOWN, _SPACE, _LINE_FEED, _WIDE, _ALPHANUMERIC, _PUNCTUATION = range(6)
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def build_text_encoder(
    spark: SparkSession,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    special_as_text: bool = False,
) -> TextEncoder:
    """Return an executor-side function that tokenizes each text in full and appends ``end_id``.

    The tokenizer adds no special tokens. With ``special_as_text``, special tokens in the input are
    encoded as plain text. The tokenizer file (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``)
    is read on the driver and broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast = spark.sparkContext.broadcast({"definition": path.read_text("utf-8")})

    def encode(texts: pa.Array) -> pa.Array:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["definition"], special_as_text
            )
        return worker_state["encoder"].encode(as_list(texts.cast(pa.binary())), end_id)

    return encode


def encode_documents(docs: DataFrame, encode: TextEncoder | None = None) -> DataFrame:
    """Return ``doc_id`` and token ``ids``. Null or empty text encodes to just the end token."""
    encode = encode or build_text_encoder(docs.sparkSession)
    return docs.select("doc_id", map_texts("text", encode, "binary").alias("ids"))


class Encoder:
    """Tokenizer wrapper that caches recurring fragments without changing the resulting ids.

    A byte-level tokenizer pre-tokenizes on spaces and punctuation and never merges across those
    boundaries. Texts are split into fragments at guaranteed boundaries, and each fragment's ids go
    into a bounded cache. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._can_cut = _is_plain_byte_level(settings)
        self._added = [token["content"].encode() for token in settings["added_tokens"]]
        self._kinds = bytes(map(_classify_byte, range(256)))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes], end_id: int) -> pa.Array:
        """Return the token ids of each UTF-8 text, followed by ``end_id``."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        split_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        dict_encoded = fragments.dictionary_encode()
        distinct_ids = pa.array(
            self._recall(as_list(dict_encoded.dictionary)), pa.large_binary()
        )
        _, id_offsets, ids = distinct_ids.take(dict_encoded.indices).buffers()
        bounds = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(split_offsets, text_offsets)
        ].tolist()
        ids, eos = ids.to_pybytes(), ID_TYPE.type(end_id).tobytes()
        return pa.array(
            [ids[start:end] + eos for start, end in zip(bounds, bounds[1:])],
            pa.binary(),
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._can_cut and data:
            byte_classes = np.frombuffer(data.translate(self._kinds), np.uint8)
            left, right = byte_classes[:-1], byte_classes[1:]
            is_line_break = (left == _LINE_FEED) & (right >= _WIDE)
            split_mask[:-2] = is_line_break | (left == _SPACE) & (right >= _WIDE)
            # Ignore splits before a text's last byte, where the lookahead reads the next text.
            split_mask[text_offsets - 1] = False
            split_mask[1:-1] |= is_line_break | (left == _ALPHANUMERIC) & (
                right == _PUNCTUATION
            )
            for token in self._added:
                for match in re.finditer(re.escape(token), data):
                    split_mask[max(match.start() - 1, 0) : match.end() + len(token)] = (
                        False
                    )
        split_mask[text_offsets] = True
        return np.flatnonzero(split_mask)

    def _recall(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_FRAGMENTS:
            # Evict the newest entries, since frequent fragments tend to be cached early.
            for fragment in list(
                islice(self._known, _REMEMBERED_FRAGMENTS * 2 // 3, None)
            ):
                del self._known[fragment]
        cached = list(map(self._known.get, fragments))
        encoded = self._ask(
            [fragment for fragment, ids in zip(fragments, cached) if ids is None]
        )
        self._known.update(
            item for item in encoded.items() if len(item[0]) <= _MAX_CACHED_LENGTH
        )
        return [
            encoded[fragment] if ids is None else ids
            for fragment, ids in zip(fragments, cached)
        ]

    def _ask(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        """Tokenize fragments, concatenating those that start a word to save tokenizer calls.

        This is safe because the pre-tokenizer splits them again at the same boundaries.
        """
        result, words = {}, []
        for fragment in fragments:
            if self._is_plain_word(fragment):
                words.append(fragment)
            else:
                result[fragment] = self._ids(fragment).tobytes()
        for batch_start in range(0, len(words), _FRAGMENTS_PER_CALL):
            batch = words[batch_start : batch_start + _FRAGMENTS_PER_CALL]
            ids = self._ids(b"".join(batch))
            word_offsets = sizes_to_offsets(list(map(len, batch)))
            bounds = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), word_offsets
            )
            packed, bounds = ids.tobytes(), (bounds * ID_TYPE.itemsize).tolist()
            result.update(
                zip(
                    batch, [packed[start:end] for start, end in zip(bounds, bounds[1:])]
                )
            )
        return result

    def _is_plain_word(self, fragment: bytes) -> bool:
        starts_word = (
            len(fragment) > 1
            and fragment[0] == 32
            and self._kinds[fragment[1]] >= _WIDE
        )
        return (
            self._can_cut
            and starts_word
            and not any(map(fragment.__contains__, self._added))
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _classify_byte(byte: int) -> int:
    if byte >= 0xC0:
        return _UNKNOWN if byte in _UNICODE_SPACE_LEAD_BYTES else _WIDE
    if 0x20 < byte < 0x7F:
        return _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION
    return {0x20: _SPACE, 0x0A: _LINE_FEED}.get(byte, _UNKNOWN)


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        )
    )
