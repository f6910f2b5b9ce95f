"""The routing metadata document of a package, built as text in the JVM.

The document is ``documents/document`` in the routing namespace, with a
``header`` of seven fields and a ``metadata`` list of typed attributes, each
``attribute_name``, ``attribute_type`` and ``attribute_values/attribute_value``.
It is written compactly after an XML declaration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import settings

DECLARATION = "<?xml version='1.0' encoding='UTF-8'?>\n"
READABLE_TIME = "dd/MM/yyyy HH:mm:ss"
CONDENSED_TIME = "yyyyMMddHHmmss"
FILE_DAY = "yyyyMMdd"


# Characters that no XML 1.0 document may hold, not even escaped.
_NOT_XML = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def escape(col: Column) -> Column:
    """Escape text for an XML element body; characters that XML forbids become U+FFFD."""
    out = F.replace(F.regexp_replace(col.cast("string"), _NOT_XML, "\ufffd"), F.lit("&"), F.lit("&amp;"))
    # A parser would read a bare carriage return as a line feed.
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\r", "&#13;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def element(tag: str, value: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), escape(F.coalesce(value.cast("string"), F.lit(""))), F.lit(f"</{tag}>"))


def attribute(name: str, kind: str, value: Column) -> Column:
    return F.concat(
        F.lit(f"<attribute><attribute_name>{name}</attribute_name><attribute_type>{kind}</attribute_type><attribute_values>"),
        element("attribute_value", value),
        F.lit("</attribute_values></attribute>"),
    )


def reconciliation_id(id_col: Column, receipt: Column) -> Column:
    return F.concat(id_col, F.lit("-"), F.date_format(receipt, CONDENSED_TIME))


def metadata_document(
    id_col: Column,
    receipt: Column,
    created: Column,
    store: Column,
    source: Column,
    form_id: Column,
    customer_id: Column,
    submission_mark: Column,
    cas_key: Column,
    classification_type: Column,
    business_area: Column,
    pages: Column,
    attachment_count: Column,
) -> Column:
    """The whole document text for one package."""
    header = F.concat(
        F.lit("<header>"),
        element("title", id_col),
        element("format", F.lit(settings.METADATA_FORMAT)),
        element("mime_type", F.lit(settings.METADATA_MIME_TYPE)),
        element("store", F.when(store, F.lit("true")).otherwise(F.lit("false"))),
        element("source", source),
        element("target", F.lit(settings.METADATA_TARGET)),
        element("reconciliation_id", reconciliation_id(id_col, receipt)),
        F.lit("</header>"),
    )
    # The attribute names and types of the routing document format, in the
    # order the document system expects them.
    attributes = F.concat(
        attribute("hmrc_time_of_receipt", "time", F.date_format(receipt, READABLE_TIME)),
        attribute("time_xml_created", "time", F.date_format(created, READABLE_TIME)),
        attribute("submission_reference", "string", id_col),
        attribute("form_id", "string", form_id),
        attribute("number_pages", "integer", pages),
        attribute("source", "string", source),
        attribute("customer_id", "string", customer_id),
        attribute("submission_mark", "string", submission_mark),
        attribute("cas_key", "string", F.coalesce(cas_key, F.lit(""))),
        attribute("classification_type", "string", classification_type),
        attribute("business_area", "string", business_area),
        attribute("attachment_count", "int", attachment_count),
    )
    return F.concat(
        F.lit(DECLARATION),
        F.lit(f'<documents xmlns="{settings.METADATA_NAMESPACE}"><document>'),
        header,
        F.lit("<metadata>"),
        attributes,
        F.lit("</metadata></document></documents>"),
    )
