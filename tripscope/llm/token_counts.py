"""Token counts of documents from word frequencies.

Tokenizing a corpus only to count tokens repeats the same work for every occurrence of a word. Here texts
are taken in blocks: each distinct word of a block is tokenized once, its number of tokens is joined to the
word's frequencies in the block's documents, and the products are summed. No token ids are kept, and no
text leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.texts import rows_of, text_bytes
from tripscope.llm.vocabulary import WordVocabulary, vocabulary, words_of

#: Words of text in a block, which bound a task's memory.
BLOCK_WORDS = 2_000_000


def block_counts(texts: list[np.ndarray], words: list[bytes], tokenizer: WordVocabulary) -> np.ndarray:
    """The tokens of each text; ``texts`` hold places in ``words``, the distinct words of the block."""
    tokens = np.fromiter((len(tokenizer.word(word)) // 4 for word in words), np.int64, len(words))
    documents = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    pairs, times = np.unique(np.concatenate([*texts, np.empty(0, np.int64)]) * len(texts) + documents, return_counts=True)
    word, document = np.divmod(pairs, max(len(texts), 1))
    sums = np.zeros(len(texts), np.int64)
    np.add.at(sums, document, tokens[word] * times)
    return sums


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    words = vocabulary(tokenizer)
    for batch in batches:
        texts, codes, size, counts, sizes = [], {}, 0, [], []
        for (data,) in rows_of(batch, "data"):
            texts.append(np.fromiter([codes.setdefault(w, len(codes)) for w in words_of(data)], np.int64))
            sizes.append(len(data))
            size += len(texts[-1])
            if size >= BLOCK_WORDS:
                counts.append(block_counts(texts, list(codes), words))
                texts, codes, size = [], {}, 0
        counts.append(block_counts(texts, list(codes), words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.concatenate(counts))],
                                         names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the file of a vocabulary that drops white space, readable by every executor. NULL and
    empty texts have no tokens. Each row gets its row, repeated rows and rows without a doc_id included.
    """
    kind = dict(documents.dtypes)["doc_id"]
    return (documents.select("doc_id", text_bytes().alias("data"))
            .mapInArrow(lambda batches: _counted(batches, tokenizer), f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
