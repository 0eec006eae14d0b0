"""Expected results of the jobs that read landing files."""

import hashlib
import io
import re
import zipfile
from datetime import datetime, timedelta
from fnmatch import fnmatchcase
from xml.dom import minidom

from tests.brute_force.source import Batch, group_by


def read_workbook(content):
    """Return the sheet rows of a workbook with standard XLSX part names, or None if it is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(node):
        cell_type = node.getAttribute("t")
        raw_value = get_text(node, "v")
        if cell_type in ("s", "b"):
            return (shared_strings if cell_type == "s" else ["False", "True"])[
                int(raw_value)
            ]
        if (
            raw_value
            and not cell_type
            and format_ids[int(node.getAttribute("s") or 0)] in ("14", "164")
        ):
            return str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(float(raw_value) * 86400))
            )
        return {"inlineStr": get_text(node, "t"), "e": None}.get(cell_type, raw_value)

    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in read_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    rows = []
    for sheet_idx, sheet_node in enumerate(read_elements("workbook.xml", "sheet")):
        for row in read_elements(parts[sheet_node.getAttribute("r:id")], "row"):
            cells = []
            for node in filter(parse_cell, row.getElementsByTagName("c")):
                letters = re.match("[A-Z]+", node.getAttribute("r"))[0]
                column = sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(letters))
                )
                cells += [None] * (column - len(cells) - 1) + [parse_cell(node)]
            if cells:
                sheet = {
                    "sheet_idx": sheet_idx,
                    "sheet_name": sheet_node.getAttribute("name"),
                }
                rows.append(
                    {**sheet, "row_no": int(row.getAttribute("r")), "cells": cells}
                )
    return rows


def versions(source):
    distinct = {
        (file["modified_at"], file["file_path"]): file
        for file in source["landing_files"]
    }
    return [
        {**file, "file_md5": hashlib.md5(file["file_bytes"]).hexdigest()}
        for _, file in sorted(distinct.items())
    ]


def newest(source):
    return {file["file_path"]: file for file in versions(source)}.values()


def is_ignored(file):
    return file["file_path"].split("/")[-1].startswith(("~$", "."))


def get_matching_feeds(source, file):
    name = file["file_path"].split("/")[-1].lower()
    matches = [
        feed
        for feed, specs in source.specs.items()
        if fnmatchcase(name, specs[0]["file_pattern"].lower())
    ]
    return [] if is_ignored(file) else sorted(matches)


def get_latest_batches(source):
    return {(entry["company_id"], entry["feed"]): entry for entry in source.registry}


def file_to_batch(source, file):
    entry = {**file, "batch_id": None, "file_date": file["modified_at"].date()}
    return Batch(source, entry, read_workbook(file["file_bytes"]) or [])


def loaded(source, file):
    batch = file_to_batch(source, file)
    is_loadable = batch.is_valid and not batch.is_rejected
    return {
        **file,
        "outcome": "success" if is_loadable else "failed",
        "rows_loaded": len(batch.yields) * is_loadable,
    }


def iter_requested_feeds(source, kind):
    for request in {
        request["request_id"]: request for request in source["run_requests"]
    }.values():
        group = request["report_group"]
        feed_names = request["feeds"] or []
        for feed, specs in (
            source.specs.items() if request["request_kind"] == kind else ()
        ):
            if (
                (group is None and not feed_names)
                or specs[0]["report_group"] == group
                or feed in feed_names
            ):
                yield {**request, "feed": feed}


def detect_landing_files(source):
    for file_versions in group_by(versions(source), "file_path").values():
        file = file_versions[-1]
        feeds = get_matching_feeds(source, file_versions[-1])
        state = "ignored" if is_ignored(file) else "matched" if feeds else "unmatched"
        metadata = {
            "size_bytes": len(file["file_bytes"]),
            "version_count": len(file_versions),
        }
        yield {**file, **metadata, "feeds": ",".join(feeds), "file_state": state}


def decode_workbooks(source):
    files = [file for file in versions(source) if not is_ignored(file)]
    return [
        file | row for file in files for row in read_workbook(file["file_bytes"]) or []
    ]


def validate_landing_files(source):
    for file in newest(source):
        for feed in get_matching_feeds(source, file):
            batch = file_to_batch(source, {**file, "feed": feed})
            for spec in batch.specs:
                sheet = batch.sheet(spec["sheet_label"])
                missing = batch.missing(sheet, spec)
                if read_workbook(file["file_bytes"]) is None:
                    verdict, found = "unreadable", []
                elif not sheet:
                    verdict = "missing_sheet"
                    found = [worksheet.name for worksheet in batch.sheets]
                else:
                    verdict, found = (
                        ("missing_columns", filter(None, sheet.headers(spec)))
                        if missing
                        else ("ok", [])
                    )
                result = {
                    "verdict": verdict,
                    "missing_headers": "|".join(missing),
                    "found": "|".join(found),
                }
                yield file | spec | result


def upload_changed_files(source):
    latest_batches = get_latest_batches(source)
    for file in newest(source):
        for feed in get_matching_feeds(source, file):
            batch = latest_batches.get((file["company_id"], feed))
            change_kind = (
                "new"
                if not batch
                else "unchanged" if batch["file_md5"] == file["file_md5"] else "changed"
            )
            yield file | {
                "feed": feed,
                "previous_batch_id": batch and batch["batch_id"],
                "change_kind": change_kind,
                "file_date": (
                    batch["file_date"]
                    if change_kind == "unchanged"
                    else file["modified_at"].date()
                ),
            }


def upload_with_retention(source):
    files = [
        file
        for file in upload_changed_files(source)
        if file["change_kind"] != "unchanged"
    ]
    files.sort(key=lambda file: (file["modified_at"], file["file_path"]))
    new = [
        file
        | {"old_batch_id": None, "source_path": file["file_path"], "raw_path": object()}
        for file in files
    ]
    old = [
        entry | {"old_batch_id": entry["batch_id"], "source_path": entry["raw_path"]}
        for entry in source.registry
    ]
    batches = [
        batch
        | {
            "version_no": version_no,
            "purged": version_no > 12 and feed_batches[-1]["old_batch_id"] is None,
        }
        for feed_batches in group_by(old + new, "company_id feed").values()
        for version_no, batch in enumerate(reversed(feed_batches), 1)
    ]
    retained_paths = {batch["raw_path"] for batch in batches if not batch["purged"]}
    return [
        batch | {"delete_file": batch["raw_path"] not in retained_paths}
        for batch in batches
    ]


def scheduled_refresh(source):
    for file in upload_changed_files(source):
        file["target_table"] = source.specs[file["feed"]][0]["target_table"]
        is_skipped = file["change_kind"] == "unchanged"
        yield (
            {**file, "outcome": "skipped", "rows_loaded": 0}
            if is_skipped
            else loaded(source, file)
        )


def forced_reload(source):
    files = group_by(upload_changed_files(source), "company_id feed")
    for request in iter_requested_feeds(source, "reload"):
        for file in files[request["company_id"], request["feed"]]:
            yield {
                **request,
                **loaded(source, file),
                "unchanged": file["change_kind"] == "unchanged",
            }


def stream_landing_ingest(source):
    hashes = {
        feed_key: entry["file_md5"]
        for feed_key, entry in get_latest_batches(source).items()
    }
    for file in versions(source):
        for feed in get_matching_feeds(source, file):
            if hashes.get((file["company_id"], feed)) != file["file_md5"]:
                hashes[file["company_id"], feed] = file["file_md5"]
                yield loaded(source, {**file, "feed": feed})
