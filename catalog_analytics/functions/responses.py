"""Classification of captured service calls and product-page fetches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
NOT_FOUND = "not_found"
RATE_LIMITED = "rate_limited"
FAILED = "failed"

# Error text the review service returns for unknown set numbers.
SET_NOT_FOUND = "Set not found"

# Reasons recorded for product-page fetches that gave no usable page.
PAGE_NOT_FOUND = "Page not found"
UNKNOWN_ERROR = "Unknown error"
PAGE_TIMEOUT = "Page took too long to load"
CLIENT_ERROR = "Client error"


def review_outcome(status="status", error_kind="error_kind", body="body") -> Column:
    """``failed`` when the call errored; ``rate_limited`` for 429; ``not_found``
    for a 200 whose top-level ``error`` is exactly the not-found text; ``ok`` for
    any other 200; ``failed`` for every other status."""
    status = F.col(status) if isinstance(status, str) else status
    error_kind = F.col(error_kind) if isinstance(error_kind, str) else error_kind
    body = F.col(body) if isinstance(body, str) else body
    error = F.get_json_object(body, "$.error")
    return (F.when(error_kind.isNotNull(), F.lit(FAILED))
            .when(status == 429, F.lit(RATE_LIMITED))
            .when((status == 200) & F.coalesce(error == SET_NOT_FOUND, F.lit(False)), F.lit(NOT_FOUND))
            .when(status == 200, F.lit(OK))
            .otherwise(F.lit(FAILED)))


def page_error_reason(status="status", error_kind="error_kind") -> Column:
    """NULL for 200, then the recorded reason for 404, other statuses, timeouts
    and client errors."""
    status = F.col(status) if isinstance(status, str) else status
    error_kind = F.col(error_kind) if isinstance(error_kind, str) else error_kind
    return (F.when(error_kind == "timeout", F.lit(PAGE_TIMEOUT))
            .when(error_kind.isNotNull(), F.lit(CLIENT_ERROR))
            .when(status == 200, F.lit(None).cast("string"))
            .when(status == 404, F.lit(PAGE_NOT_FOUND))
            .otherwise(F.lit(UNKNOWN_ERROR)))
