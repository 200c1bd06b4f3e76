"""Inbox file ingestion: load valid files as rows and quarantine malformed files in their entirety."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.runtime.scratch import cached
from martwright.schema import Entity
from martwright.sources.inbox import (
    get_malformed_files,
    extract_entity_records,
    is_entity_file,
    parse_files,
)
from martwright.sources.partitions import Partition
from martwright.sources.tables import Table

log = logging.getLogger(__name__)


def ingest_files(
    files: DataFrame,
    entity: Entity,
    clean: Callable[[DataFrame], DataFrame],
    target: Table | Partition,
    quarantine: Table | Partition,
) -> None:
    """Overwrite `target` with the entity's cleaned records and `quarantine` with its malformed files."""
    with cached(parse_files(files.filter(is_entity_file(entity)))) as parsed_files:
        target.replace(clean(extract_entity_records(parsed_files, entity)))
        malformed_count = quarantine.replace(get_malformed_files(parsed_files))
    if malformed_count:
        log.warning(
            "%d broken %s files were set aside in %s",
            malformed_count,
            entity.name,
            quarantine.location,
        )
