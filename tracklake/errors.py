"""Fatal job errors. Jobs never catch them, so every failure propagates to the scheduler."""


class LakeError(Exception):
    """The lake is in an invalid state for the job."""


class MissingTableError(LakeError):
    """No table exists at the expected location."""


class SchemaMismatchError(LakeError):
    """A required field is missing from a table or has a different type."""


class TableLockedError(LakeError):
    """The table is locked by another writer, so this job wrote nothing to it."""


class ColumnCollisionError(LakeError):
    """A document field's column name would collide with another column."""


class AmbiguousMatchError(LakeError):
    """Multiple source rows match the same target row, making the upsert ambiguous."""
