"""Call an external translation service from Spark tasks, with batching and rate limiting."""

from __future__ import annotations

import inspect
import logging
import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import batched, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Label kinds: a role alone, such as "Dekan", or a role followed by the name of its institution.
ROLE = "role"
INSTITUTION_ROLE = "institution_role"


def keep_german(labels: list[str]) -> list[str]:
    """Offline stub that returns the labels unchanged for the sheet's reviewer to translate."""
    return labels


def mark_untranslated(labels: list[str], kind: str) -> list[str]:
    """Offline stub that appends the kind to each German label so it is easy to spot in a sheet."""
    return [f"{label} [{kind}]" for label in labels]


def show_settings(labels: list[str], model: str, prompt: str) -> list[str]:
    """Offline stub that appends the model and prompt to each German label."""
    return [f"{label} {model} {prompt}" for label in labels]


@dataclass(frozen=True)
class Translator:
    """A German-to-English translation function with its batching, retry and rate limit settings.

    The function must return one translation per label. If it has a `kind`, `model` or `prompt`
    parameter, it also receives the batch's label kind, the `model`, or that kind's entry in
    `prompts`. A draft is reused only by a translator with the same `identity`, model and prompt.

    `calls_per_minute` is the rate limit across all tasks, including retries; `connections` is the
    number of tasks that share it. Without a limit, every task in the cluster may call the function.
    """

    translate: Callable[[list[str]], Sequence[str | None]] = keep_german
    calls_per_minute: int | None = None
    connections: int = 4
    batch_size: int = 100
    max_attempts: int = 10
    model: str | None = None
    prompts: Mapping[str, str] = field(default_factory=dict)
    name: str | None = None

    def __post_init__(self) -> None:
        if unknown_kinds := set(self.prompts) - {ROLE, INSTITUTION_ROLE}:
            raise ValueError(f"There is no kind of label called {min(unknown_kinds)}")

    @property
    def identity(self) -> str:
        """An identifier for this translator that is safe to use as a directory name.

        Derived from `name` if set, otherwise from the function's import path. Lambdas, partials
        and callable objects have no import path, so a hash of their pickled form identifies them.
        """
        if self.name is not None:
            return f"named-{quote(self.name, safe='').replace('%', '+')}"
        func_or_type = (
            self.translate
            if hasattr(self.translate, "__name__")
            else type(self.translate)
        )
        module = getattr(func_or_type, "__module__", None)
        identity = re.sub(r"\W+", "-", f"by {module} {func_or_type.__name__}")
        imported = getattr(sys.modules.get(module), func_or_type.__name__, None)
        if imported is self.translate and module != "__main__":
            return identity
        return (
            f"{identity}-{sha256(cloudpickle.dumps(self.translate)).hexdigest()[:16]}"
        )

    @property
    def tasks(self) -> int | None:
        """The maximum number of tasks that may call the service, or None if unlimited."""
        return self.calls_per_minute and min(self.connections, self.calls_per_minute)

    def draft_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's `label_de` and `label_kind` with a `draft_en` (null on failure)."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for kind, group in groupby(rows, lambda row: row.get("label_kind", ROLE)):
            for chunk in batched((row["label_de"] for row in group), self.batch_size):
                drafts = pa.array(self._ask(chunk, kind), pa.string())
                kinds = [kind] * len(chunk)
                yield pa.record_batch(
                    {"label_de": chunk, "draft_en": drafts, "label_kind": kinds}
                )

    def _ask(self, labels: Sequence[str], kind: str) -> list[str | None]:
        options = {"kind": kind, "model": self.model, "prompt": self.prompts.get(kind)}
        params = inspect.signature(self.translate).parameters
        kwargs = {
            key: value
            for key, value in options.items()
            if key in params and value is not None
        }
        for attempt in range(1, self.max_attempts + 1):
            # Sleep before the call rather than after, to also throttle retried and successive tasks.
            if self.calls_per_minute:
                time.sleep(60 / (self.calls_per_minute // self.tasks))
            try:
                results = zip(
                    labels, self.translate(list(labels), **kwargs), strict=True
                )
                return [
                    draft if draft and draft.strip() else None for _, draft in results
                ]
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "Attempt %d failed: %r", attempt, error
                )
        return [None] * len(labels)
