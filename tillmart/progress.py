"""Track the completion status and failed rules of each warehouse build step."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources import files
from tillmart.sources.literals import create_small_dataframe

STEPS = ("land", "stage", "model", "check", "export", "signed_pnl")

Findings = dict[str, list[str] | None]


@dataclass(frozen=True)
class StepResult:
    """A step's report and the names of its failed rules or checks."""

    report: DataFrame
    broken: Sequence[str] = ()


def layer_result(
    spark: SparkSession,
    counts: Mapping[str, int],
    tables: Iterable[str],
    rules: Sequence[str],
) -> StepResult:
    """Create a layer's build result from its row count per table and violation count per rule."""
    rows = [
        (kind, name, counts[name])
        for kind, names in (("table", tables), ("rule", rules))
        for name in names
    ]
    report = create_small_dataframe(
        spark, rows, "kind string, name string, row_count bigint"
    )
    return StepResult(report, [rule for rule in rules if counts[rule]])


class Progress:
    """A state file stored alongside the tables, so that a build can resume without skipping a failed step."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def findings(self) -> Findings:
        """Map each started step to its failed rules, or to None if it did not finish."""
        return json.loads(files.read_text(self.spark, self.path) or "{}")

    def reopen(self, step: str) -> None:
        """Mark a step as unfinished and invalidate all downstream steps, since their inputs are about to change."""
        self._write({**self._before(step), step: None})

    def finish(self, step: str, failed_rules: Sequence[str]) -> None:
        self._write({**self._before(step), step: list(failed_rules)})

    @contextmanager
    def amending(self) -> Iterator[Findings]:
        """Guard a change to stored layers outside a build, yielding their findings for the caller to update.

        If the change is interrupted, no step is marked finished, so the next build starts from scratch. If it
        succeeds, the layers are marked as built but must be checked again.
        """
        layer_findings = self._before("check")
        self._write(dict.fromkeys(layer_findings))
        yield layer_findings
        self._write(layer_findings)

    def _before(self, step: str) -> Findings:
        return {
            name: failures
            for name, failures in self.findings().items()
            if STEPS.index(name) < STEPS.index(step)
        }

    def _write(self, findings: Findings) -> None:
        files.write_text(self.spark, self.path, json.dumps(findings))
