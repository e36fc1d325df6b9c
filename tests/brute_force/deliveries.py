"""Reference implementation for parsing catalog fetches and snapshot files."""

import json
import re
from itertools import count

from forecourt.schemas import LISTING_FIELDS
from tests.brute_force import group_by, values


def csv_records(fetch: dict) -> list[list[tuple]]:
    """Parse a fetch's CSV payload into one list of (field_no, field, value) tuples per record."""
    try:
        text = (fetch["csv_bytes"] or b"").decode(fetch["declared_encoding"] or "utf-8")
    except (LookupError, UnicodeError):
        text = fetch["csv_bytes"].decode("latin-1")
    text = text.removeprefix("\N{BYTE ORDER MARK}") + "\n"
    first_line = text[: text.index("\n")]
    separator = ";" if first_line.count(";") > first_line.count(",") else ","
    rows, row = [], []
    for cell in re.finditer(
        rf'(?:"((?:[^"]|"")*)"|([^{separator}\n]*?))({separator}|\r?\n)', text
    ):
        if row or cell[0].strip("\r\n"):
            row.append(cell[2] if cell[1] is None else cell[1].replace('""', '"'))
            if cell[3] != separator:
                rows, row = [*rows, row], []
    header, *records = rows or [[]]
    column_indices = [
        index for index, field in enumerate(header) if field not in header[index + 1 :]
    ]
    return [
        [
            (i + 1, header[i], record[i] if i < len(record) else None)
            for i in column_indices
        ]
        for record in records
    ]


def parse_json_object(text, **options) -> dict | None:
    try:
        document = json.loads(text or "", parse_constant=int, **options)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def api_fetch(pages: list[dict]) -> tuple[str, list[tuple[int, dict]]]:
    """Return the outcome of a paginated fetch and its (page number, record) pairs."""
    pages_by_number = {page["page"]: page for page in pages}
    records = []
    for page_no in count(1):
        if page_no not in pages_by_number:
            return "missing page", []
        page = pages_by_number[page_no]
        if page["http_status"] != 200:
            return (
                "not served" if page["http_status"] in (400, 404) else "server error"
            ), []
        document = parse_json_object(page["body"], parse_float=str, parse_int=str)
        if document is None:
            return "unreadable page", []
        data = document.get("data") or []
        total = (document.get("meta") or {}).get("total")
        for record in data:
            records.append(
                (
                    page_no,
                    {
                        k: json.dumps(v) if isinstance(v, bool) else v
                        for k, v in record.items()
                    },
                )
            )
        if (
            len(data) < page["page_size"]
            or total is None
            or len(records) >= float(total)
        ):
            return "complete", records


def fetch_results(tables: dict) -> list[dict]:
    pages_by_fetch = group_by(
        tables["catalog_api_pages"], lambda page: page["fetch_id"]
    )
    results = []
    for fetch in tables["catalog_fetches"]:
        outcome, page_records = api_fetch(pages_by_fetch[fetch["fetch_id"]])
        records = [record for _, record in page_records]
        if outcome == "not served":
            records = [
                {field: value for _, field, value in cells}
                for cells in csv_records(fetch)
            ]
        fetch_method = "csv" if outcome == "not served" else "api"
        results.append(
            fetch
            | dict(
                outcome=outcome,
                via=fetch_method,
                records=records,
                snapshot_date=fetch["fetched_at"].date(),
            )
        )
    return results


def landed_records(tables: dict) -> list[dict]:
    non_empty_fetches = sorted(
        (f for f in fetch_results(tables) if f["records"]),
        key=lambda f: (f["fetched_at"], f["fetch_id"]),
    )
    latest = {
        (fetch["resource"], fetch["snapshot_date"]): fetch
        for fetch in non_empty_fetches
    }
    return [
        fetch
        | {
            "record_count": len(fetch["records"]),
            "record_no": record_no,
            "record": record,
        }
        for fetch in latest.values()
        for record_no, record in enumerate(fetch["records"], start=1)
    ]


def normalize_record(record: dict) -> dict:
    normalized = {}
    for field, value in record.items():
        if normalized.get(values.canonicalize_header(field)) is None:
            normalized[values.canonicalize_header(field)] = value
    return normalized


def parse_envelope(file: dict) -> dict:
    name = file["object_name"]
    prefix = next(
        (
            p
            for p in ("raw/catalog/", "raw/scraping/")
            if name.startswith(p) and name.endswith(".json")
        ),
        None,
    )
    document = parse_json_object(file["body"]) if prefix else None
    envelope = {
        key: value for key, value in (document or {}).items() if value is not None
    }
    records = (
        envelope.get("data")
        or (prefix == "raw/scraping/" and envelope.get("annonces"))
        or []
    )
    declared_count = envelope.get("record_count", envelope.get("total_annonces"))
    return file | {
        "prefix": prefix,
        "readable": document is not None,
        "source": envelope.get("source"),
        "snapshot_time": envelope.get("extracted_at", envelope.get("scraped_date")),
        "declared_count": declared_count if type(declared_count) is int else None,
        "n_records": None if document is None else len(records),
        "records": records,
    }


def latest_files(objects: list[dict]) -> list[dict]:
    files = sorted(
        map(parse_envelope, objects),
        key=lambda file: (file["last_modified"], file["object_name"]),
    )
    return list(
        {
            (file["bucket_name"], file["prefix"]): file
            for file in files
            if file["prefix"]
        }.values()
    )


def typed_listings(file: dict) -> list[dict]:
    fields = {field for record in file["records"] for field in record}

    def parse_numeric_field(
        record: dict, legacy_field: str, current_field: str, parser
    ):
        value = record.get(legacy_field if legacy_field in fields else current_field)
        return parser(value) if isinstance(value, str | None) else float(value)

    return [
        {field: record.get(field) for field in LISTING_FIELDS}
        | {
            "object_id": file["object_id"],
            "record_no": record_no,
            "snapshot_time": file["snapshot_time"],
            "annee": values.parse_year(record.get("annee")),
            "prix_eur": parse_numeric_field(
                record, "prix_brut", "prix_eur", values.parse_price
            ),
            "kilometrage_km": parse_numeric_field(
                record, "kilometrage", "kilometrage_km", values.parse_mileage
            ),
            "unparsed": frozenset(
                item for item in record.items() if item[1] is not None
            ),
        }
        for record_no, record in enumerate(file["records"], start=1)
    ]
