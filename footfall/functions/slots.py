"""Time-of-day slots, such as night, working hours and evening."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when

from footfall.functions.clock import DAY, HOUR, period_start
from footfall.functions.columns import ColumnOrName


@dataclass(frozen=True)
class DaySlots:
    """A day split at whole hours into half-open time slots, labelled like `09-17`."""

    boundaries: tuple[int, ...] = (9, 17)

    def __post_init__(self) -> None:
        if any(start >= end for start, end in self.spans):
            raise ValueError(
                f"slot boundaries must rise within 1 to 23: {self.boundaries}"
            )

    @property
    def spans(self) -> list[tuple[int, int]]:
        """The start and end hour of every slot."""
        return list(pairwise((0, *self.boundaries, 24)))

    @property
    def labels(self) -> list[str]:
        """The label of every slot, in order."""
        return [f"{start:02d}-{end:02d}" for start, end in self.spans]

    def label(self, epoch_seconds: ColumnOrName) -> Column:
        """Return the label of the slot that contains `epoch_seconds`."""
        return self._choose(epoch_seconds, self.labels)

    def end(self, epoch_seconds: ColumnOrName) -> Column:
        """Return the containing slot's exclusive end in epoch seconds, unique per day and slot."""
        end_offsets = [end * HOUR for _, end in self.spans]
        return period_start(epoch_seconds, DAY) + self._choose(
            epoch_seconds, end_offsets
        )

    def _choose(self, epoch_seconds: ColumnOrName, values: list) -> Column:
        second_of_day = pmod(epoch_seconds, lit(DAY))
        cases = [
            when(second_of_day < hour * HOUR, v)
            for hour, v in zip(self.boundaries, values)
        ]
        return coalesce(*cases, lit(values[-1]))


DEFAULT_SLOTS = DaySlots()
WORK_SLOT = "09-17"
