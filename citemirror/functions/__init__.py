"""Column functions: field extraction, identifiers, dates and hashes."""

from citemirror.functions.dates import publication_date, publication_year
from citemirror.functions.ids import author_id, mesh_id, uuid5

__all__ = ["author_id", "mesh_id", "publication_date", "publication_year", "uuid5"]
