"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import cached_property
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quizmill.llm.arrays import segment_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_IDS = pa.list_(pa.uint32())
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": _IDS})
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 100
_PROBE_TEXT = " It's 12\t34 , ok!  (A\nb)\r\n\n'd -\v́e\fΟΔΟΣ 世界 of the "


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Many tokenizers discard whitespace and never merge tokens across it. For those, each distinct
    word is encoded once and stored in a size-limited cache, which is several times faster. A probe
    text detects whether a tokenizer qualifies; otherwise each text is encoded individually.

    Args:
        definition: The tokenizer's JSON definition. Truncation and padding are disabled.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._memory: list[pa.RecordBatch] = []

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words_are_independent(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._encode_text(word)
        ]
        return per_word_ids == self._encode_text(_PROBE_TEXT) and all(
            token.content.split() == [token.content] for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the untruncated token ids of each text. A null text yields an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._words_are_independent:
            return pa.array(map(self._encode_text, texts.to_pylist()), _IDS)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and storing any cache misses."""
        if sum(batch.nbytes for batch in self._memory) > _MEMORY_BYTES:
            self._memory.clear()
        # index_in builds a hash table from its second argument, so pass the smaller array there.
        cache = pa.Table.from_batches(self._memory, _WORD_CACHE_SCHEMA)
        hit_indices = pc.index_in(cache["word"], words)
        cached_ids = cache["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.record_batch(
            [new_words, self._encode_words(new_words)], schema=_WORD_CACHE_SCHEMA
        )
        self._memory.append(new_entries)
        ids = pa.concat_arrays([*cached_ids.chunks, new_entries["ids"]])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in space-joined batches, then split the ids by word using token offsets."""
        word_starts = segment_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids = [np.zeros(0, np.uint32)]
        token_ends = [np.zeros(0, np.int64)]
        batches = batched(np.asarray(words), _WORDS_PER_CALL)
        for start, batch in zip(word_starts[::_WORDS_PER_CALL], batches):
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            token_ends.append(
                start + np.fromiter(map(itemgetter(1), encoded.offsets), np.int64)
            )
        offsets = np.searchsorted(np.concatenate(token_ends), word_starts, "right")
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))
