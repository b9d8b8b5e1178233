"""Building every cohort definition of a library in one run.

A library is a table or folder of definition files as users download them,
each named by its cohort's number (``1793001.json``).  A file that cannot be
built (a web error page in place of a definition, a clause that is not
evaluated) is reported with the reason and doesn't keep the others from
being built.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from orrery.plans.cohort_build import build_parsed
from orrery.plans.cohort_spec import CohortSpec, InvalidDefinition, UnsupportedDefinition, parse_definition
from orrery.session import materialize
from orrery.sources.cdm import Cdm
from orrery.sources.cohort_table import cohort_counts, read_cohorts, write_cohort

log = logging.getLogger(__name__)

NUMBERED_FILE = re.compile(r"(?:^|/)(\d+)\.json$")


@dataclass
class Library:
    """Definitions that can be built, as (path, cohort id, definition), and why each other file can't."""

    definitions: list[tuple[str, int, CohortSpec]] = field(default_factory=list)
    rejected: dict[str, str] = field(default_factory=dict)

    @property
    def cohort_ids(self) -> list[int]:
        return [cid for _, cid, _ in self.definitions]


def parse_library(files: DataFrame) -> Library:
    """Parse every file of ``files`` (``path``, ``content``); definitions are written by people, so they fit the driver."""
    library = Library()
    for row in files.select("path", "content").orderBy("path").collect():
        number = NUMBERED_FILE.search(row["path"])
        try:
            if not number:
                raise InvalidDefinition("the file is not named by a cohort number")
            cohort_id = int(number[1])
            if cohort_id in library.cohort_ids:
                raise InvalidDefinition(f"another file defines cohort {cohort_id}")
            library.definitions.append((row["path"], cohort_id, parse_definition(row["content"])))
        except (InvalidDefinition, UnsupportedDefinition) as problem:
            library.rejected[row["path"]] = str(problem)
            log.warning("cohort definition %s is left out: %s", row["path"], problem)
    return library


def build_library(cdm: Cdm, files: DataFrame, table_path: str) -> tuple[Library, DataFrame]:
    """Build the definitions of ``files`` into the cohort table; rows of other cohorts stay.

    Returns the library and ``(cohort_definition_id, n_rows)`` with 0 for an empty cohort.
    """
    library = parse_library(files)
    if library.definitions:
        write_cohort(materialize(build_parsed(cdm, files, library.definitions), "library"), table_path, library.cohort_ids)
    return library, cohort_counts(cdm.spark, read_cohorts(cdm.spark, table_path), library.cohort_ids)
