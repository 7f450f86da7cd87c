"""Per-document token counts using a pretrained tokenizer.

Long texts are split at boundaries that no token can span. The pieces are encoded in batches of
similar byte size, and only the token counts are returned. No shuffle is required.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstream.llm.columns import text_or_empty
from tillstream.llm.texts import byte_lengths, slice_by_size, iter_text_slices

# A single space between two letters. Special tokens, digits and runs of spaces are never split.
_WORD_BOUNDARY = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_PROBE_TEXT = (
    "It is one of the words in a line,\n  and über  Ärger или 漢字 too. I'm at a b c"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    piece_chars: int = 1024,
    batch_bytes: int = 2**18,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, adding no special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or Tokenizers ``.json`` file in
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. It is read on
    the driver and shipped to the executors. ``piece_chars`` and ``batch_bytes`` limit memory use
    and never affect the counts. Null texts are treated as empty, and IDs may be null or duplicated.
    """
    backend_cls = _BACKENDS_BY_SUFFIX.get(os.path.splitext(tokenizer_file)[1])
    if backend_cls is None:
        raise ValueError(f"{tokenizer_file} is neither a .model nor a .json file")
    with open(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_file), "rb"
    ) as file:
        model_bytes = file.read()

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(backend_cls(model_bytes), piece_chars, batch_bytes)
        for texts in batches:
            slices = iter_text_slices(texts, batch_bytes)
            yield pa.array(
                np.concatenate(
                    [counter.count(texts[row_slice]) for row_slice in slices]
                )
            )

    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )


class _SentencePieceBackend:
    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        tokens = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self.joins_words = any(
            _SPACE_MARKER in token.lstrip(_SPACE_MARKER) for token in tokens
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]


class _HuggingFaceBackend:
    def __init__(self, model_bytes: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        pre_tokenizer = self._model.pre_tokenizer
        self.joins_words = (
            pre_tokenizer is None or len(pre_tokenizer.pre_tokenize_str("of the")) < 2
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(ids)
            for ids in self._model.encode_batch_fast(texts, add_special_tokens=False)
        ]


_BACKENDS_BY_SUFFIX = {".model": _SentencePieceBackend, ".json": _HuggingFaceBackend}


class _TokenCounter:
    """Counts tokens piece by piece if tokens never span words, and on whole texts otherwise.

    Some tokenizers add a prefix space to every input, which replaces the space at a split point.
    Others need the original space. Encoding a probe text detects which behavior applies.
    """

    def __init__(
        self,
        encoder: _SentencePieceBackend | _HuggingFaceBackend,
        piece_chars: int,
        batch_bytes: int,
    ):
        self._encoder = encoder
        self._piece_chars = piece_chars
        self._batch_bytes = batch_bytes
        valid_skips = (
            skip_chars
            for skip_chars in (0, 1)
            if [sum(encoder.lengths(_split_text(_PROBE_TEXT, 1, skip_chars)))]
            == encoder.lengths([_PROBE_TEXT])
        )
        self._skip = None if encoder.joins_words else next(valid_skips, None)

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces_by_text = [self._cut(text or "") for text in texts.to_pylist()]
        pieces = [piece for text_pieces in pieces_by_text for piece in text_pieces]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text_pieces) for text_pieces in pieces_by_text]
        )
        token_counts = np.zeros(len(texts), np.int64)
        for batch in slice_by_size(byte_lengths(pa.array(pieces)), self._batch_bytes):
            np.add.at(
                token_counts, text_indices[batch], self._encoder.lengths(pieces[batch])
            )
        return token_counts

    def _cut(self, text: str) -> list[str]:
        return (
            [text]
            if self._skip is None
            else _split_text(text, self._piece_chars, self._skip)
        )


def _split_text(text: str, piece_chars: int, skip_chars: int) -> list[str]:
    """Split at the first word boundary after every ``piece_chars``, dropping ``skip_chars`` there."""
    pieces, start = [], 0
    while boundary := _WORD_BOUNDARY.search(text, start + piece_chars):
        pieces.append(text[start : boundary.start()])
        start = boundary.start() + skip_chars
    return [*pieces, text[start:]]
