"""Request model, endpoint interfaces and HTTP client for a paginated API."""

import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame

from claimloom import errors
from claimloom.errors import PageError
from claimloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
pickle_module_by_value(errors.__name__)


@dataclass(frozen=True)
class PageRequest:
    """A request for ``size`` records starting at ``offset``, where ``filter_field`` equals ``filter_value``.

    No filter is applied if ``filter_field`` is None. ``data_year`` selects the release when there are several.
    """

    filter_field: str | None
    filter_value: str | None
    size: int
    offset: int
    data_year: int | None = None


# An endpoint returns the response body for a page request, or raises PageError. It is called on executors.
Endpoint = Callable[[PageRequest], str]


@runtime_checkable
class BulkEndpoint(Protocol):
    """A source that Spark can read directly, such as a stored API mirror. It serves a batch of requests at once."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body`` columns to requests with a year, filter, ``page_size`` and ``page_offset``."""


@dataclass(frozen=True)
class HttpEndpoint:
    """An HTTP client for a paginated JSON API. ``url`` is a single URL or a mapping from release year to URL."""

    url: str | Mapping[int, str]
    timeout_seconds: float = 60.0

    def address(self, request: PageRequest) -> str:
        """Build the full URL for a page request."""
        base_url = (
            self.url if isinstance(self.url, str) else self.url[request.data_year]
        )
        query_params = [("size", request.size), ("offset", request.offset)]
        if request.filter_field is not None:
            query_params.append(
                (f"filter[{request.filter_field}]", request.filter_value)
            )
        return f"{base_url}{'&' if '?' in base_url else '?'}{urllib.parse.urlencode(query_params)}"

    def __call__(self, request: PageRequest) -> str:
        try:
            with urllib.request.urlopen(
                self.address(request), timeout=self.timeout_seconds
            ) as response:
                if response.status != 200:
                    raise PageError(
                        f"{request} was answered with status {response.status}",
                        response.status,
                    )
                return response.read().decode("utf-8-sig")
        except (OSError, HTTPException, UnicodeError) as error:
            raise PageError(
                f"{request} failed: {error}", getattr(error, "code", None)
            ) from error
