"""Reviews that can be shared: authors become pseudonyms that only the owner of a secret can link.

A pseudonym is a keyed hash (HMAC-SHA-256) of the author's id. The secret travels to the tasks
inside the serialised function, never as a literal of the plan, so neither ``explain`` nor the
event log shows it.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECRET_BYTES = 32

#: Columns of the shared table and the review columns that they come from.
SHARED_COLUMNS = {
    "hotel_id": "locationId", "reviewer_key": "userId", "language": "language", "rating": "rating",
    "created_date_raw": "createdDate", "helpful_votes": "helpfulVotes", "title": "title", "text": "text",
    "trip_type": "tripType",
}


def reviewer_key(user_id: Column, secret: bytes | None = None) -> Column:
    """The author's pseudonym, NULL where the id is.

    The same secret gives an author the same pseudonym in every run. Without one, a new secret
    is drawn and forgotten, and nobody can link the pseudonyms to ids or to another run.
    """
    if secret is not None and len(secret) < 16:
        raise ValueError("a secret needs at least 16 bytes")
    key = secret or secrets.token_bytes(SECRET_BYTES)

    @F.arrow_udf("string")
    def keyed(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else hmac.new(key, i.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()
                         for i in ids.to_pylist()], pa.string())

    return keyed(user_id)


def anonymized_reviews(review_sheet: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Every review row without its id and its author's name, the author's id as a pseudonym."""
    return review_sheet.select(*[
        (reviewer_key(F.col(source), secret) if name == "reviewer_key" else F.col(source)).alias(name)
        for name, source in SHARED_COLUMNS.items()])
