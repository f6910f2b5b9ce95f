"""Fixed values of the submission ledger: spellings, limits, timings and texts.

The spellings and texts below are part of the wire and storage formats that
callers and the exchange already use, so they must stay exactly as written.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

# Ledger statuses, in lifecycle order.
SUBMITTED = "Submitted"
FORWARDED = "Forwarded"
PROCESSED = "Processed"
FAILED = "Failed"
COMPLETED = "Completed"
STATUSES = (SUBMITTED, FORWARDED, PROCESSED, FAILED, COMPLETED)

# Statuses whose rows wait for an outbound message.
SENDABLE_STATUSES = (SUBMITTED, PROCESSED, FAILED)

# Failure types stored on a ledger row.
FAILURE_SDES = "sdes"
FAILURE_TIMEOUT = "timeout"
FAILURE_TYPES = (FAILURE_SDES, FAILURE_TIMEOUT)

# Notification kinds sent by the exchange.
FILE_READY = "FileReady"
FILE_RECEIVED = "FileReceived"
FILE_PROCESSED = "FileProcessed"
FILE_PROCESSING_FAILURE = "FileProcessingFailure"
NOTIFICATION_KINDS = (FILE_READY, FILE_RECEIVED, FILE_PROCESSED, FILE_PROCESSING_FAILURE)
INFORMATIONAL_KINDS = (FILE_READY, FILE_RECEIVED)

# Outbound channels and the one response code each treats as success.
CHANNEL_FILE_READY = "file_ready"
CHANNEL_CALLBACK = "callback"
SUCCESS_CODES = {CHANNEL_FILE_READY: 204, CHANNEL_CALLBACK: 200}

# Timings.
LOCK_TTL = timedelta(seconds=30)
ITEM_TIMEOUT = timedelta(hours=24)
RETENTION = timedelta(days=30)
TIMEOUT_REASON = "Did not receive a callback from SDES within PT24H"

# Default moment for jobs that take an ``as_of`` argument. Jobs never read the
# wall clock; pass the moment of the run explicitly.
DEFAULT_AS_OF = datetime(2024, 1, 31, 12, 0, 0, tzinfo=timezone.utc)

# The default for jobs that replay the activity log, which runs for a month more.
DEFAULT_REPLAY_AS_OF = datetime(2024, 2, 29, 12, 0, 0, tzinfo=timezone.utc)

# Listing defaults.
PAGE_SIZE = 50
DUE_BATCH_SIZE = 10

# Intake limits.
MAX_ATTACHMENTS = 5
MAX_ATTACHMENT_BYTES = 5_000_000
ACCEPTED_ATTACHMENT_TYPES = ("application/pdf", "image/jpeg", "application/octet-stream")
CALLBACK_HOST_SUFFIX = ".mdtp"
ALLOW_LOCALHOST_CALLBACKS = True

# Maximum lengths of the text fields of a request, in UTF-16 code units.
MAX_LENGTHS = {
    "source": 10,
    "formId": 12,
    "customerId": 32,
    "submissionMark": 32,
    "casKey": 65,
    "classificationType": 64,
    "businessArea": 32,
}

# Error messages shown to callers.
MSG_REQUIRED = "This field is required"
MSG_MAX_LENGTH = "Maximum length is {n}"
MSG_BOOLEAN = "error.boolean"
ERR_OWNER = "owner.invalid"
ERR_REFERENCE = "submissionReference.invalid"
ERR_URL = "callbackUrl.invalid"
ERR_URL_HOST = "callbackUrl.invalidHost"
ERR_TIME_OF_RECEIPT = "timeOfReceipt.invalid"
ERR_PDF_INVALID = "error.pdf.invalid"
ERR_MAX_ATTACHMENTS = "error.maxNumber"
ERR_DUPLICATE_NAMES = "error.duplicate-names"
ERR_FILE_SIZE = "error.file-size"
ERR_MIME_TYPE = "error.mime-type"
ERR_DUPLICATE_KEY = "submissionReference.duplicate"

# Fixed values of the routing document format that the downstream document
# system reads from every package: its XML namespace, the file format, MIME
# type and target system.
METADATA_NAMESPACE = "http://govtalk.gov.uk/hmrc/gis/content/1"
METADATA_FORMAT = "pdf"
METADATA_MIME_TYPE = "application/pdf"
METADATA_TARGET = "DMS"

# Audit event names.
AUDIT_SUBMIT = "SubmitPdf"
AUDIT_NOTIFICATION = "SdesCallback"
AUDIT_RETRY = "RetrySubmission"

# Gauge names: submission-item.<status in lower case>.count
GAUGE_TEMPLATE = "submission-item.{status}.count"

# Addressing of file-ready messages to the exchange. These are deployment
# settings agreed with the exchange; pass the real ones to the jobs.
INFORMATION_TYPE = "information-type"
RECIPIENT_OR_SENDER = "document-intake"
LOCATION_PREFIX = ""
