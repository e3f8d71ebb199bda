"""Helpers for locating a Hugging Face ``tokenizers`` file and broadcasting it to executors."""

import hashlib
import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedstats.llm.tasks import worker_cache

Tool = TypeVar("Tool")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class BroadcastTokenizer:
    """A tokenizer file that is read on the driver and broadcast, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        self._digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def settings(self) -> dict:
        return json.loads(self._content.value)

    def tool(self, factory: Callable[[Tokenizer], Tool]) -> Tool:
        """Return ``factory(tokenizer)``, cached per worker across tasks. Truncation and padding are disabled."""
        cache_key = (factory, self._digest)
        if cache_key not in worker_cache:
            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(self._content.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            worker_cache[cache_key] = factory(tokenizer)
        return worker_cache[cache_key]
