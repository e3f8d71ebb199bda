"""Names and schemas for input messages and output documents."""

from dataclasses import dataclass

# SQL types used to validate JSON values.
NUMBER = "double"
INTEGER = "bigint"
TEXT = "string"


@dataclass(frozen=True)
class Field:
    """Maps a top-level JSON key to its expected type and target column."""

    key: str
    kind: str
    column: str
    required: bool = True


TRANSACTION = "transaction"
RATE = "rate"
BLOCK = "block"
FEEDS = (TRANSACTION, RATE, BLOCK)

# Synthetic feed of timestamp-only heartbeat rows. They close windows while the real feeds are idle.
CLOCK = "clock"

# Payload fields for each feed. All feeds parse into the same columns, so they can share one DataFrame.
FEED_FIELDS = {
    TRANSACTION: (
        Field("transaction_total_amount", NUMBER, "number"),
        Field("transaction_timestamp", TEXT, "time_text"),
        Field("transaction_hash", TEXT, "hash_text"),
    ),
    RATE: (
        Field("rate", NUMBER, "number"),
        Field("timestamp", TEXT, "time_text"),
    ),
    BLOCK: (
        Field("block_reward", NUMBER, "number"),
        Field("block_timestamp", TEXT, "time_text"),
        Field("block_found_by", TEXT, "found_by"),
        Field("block_hash", TEXT, "hash_text", required=False),
    ),
}

# Feed-specific columns as (name, type, parsed source column).
TYPED_COLUMNS = {
    TRANSACTION: (
        ("transaction_total_amount", "double", "number"),
        ("transaction_hash", "string", "hash_text"),
        ("transaction_timestamp", "string", "time_text"),
    ),
    RATE: (
        ("rate", "double", "number"),
        ("rate_timestamp", "string", "time_text"),
    ),
    BLOCK: (
        ("found_by", "string", "found_by"),
        ("block_timestamp", "string", "time_text"),
        ("block_reward", "double", "number"),
        ("block_hash", "string", "hash_text"),
    ),
}

TRANSACTIONS_INDEX = "transactions"
BLOCKS_INDEX = "blocks"
RATES_INDEX = "rates"

# Document type and fields for each index.
DOCUMENT_TYPES = {
    TRANSACTIONS_INDEX: "transaction",
    BLOCKS_INDEX: "block",
    RATES_INDEX: "rate",
}
DOCUMENT_FIELDS = {
    TRANSACTIONS_INDEX: (
        Field("transaction_total_amount", NUMBER, "amount"),
        Field("transaction_total_amount_euro", NUMBER, "amount_euro"),
        Field("max_amount", NUMBER, "max_amount"),
        Field("max_amount_euro", NUMBER, "max_amount_euro"),
        Field("nb_transaction", INTEGER, "nb_transaction"),
        Field("transaction_timestamp", TEXT, "time_text"),
    ),
    BLOCKS_INDEX: (
        Field("block_reward", NUMBER, "amount"),
        Field("block_reward_euro", NUMBER, "amount_euro"),
        Field("foundBy", TEXT, "found_by"),
        Field("block_timestamp", TEXT, "time_text"),
    ),
    RATES_INDEX: (
        Field("rate", NUMBER, "amount"),
        Field("timestamp", TEXT, "time_text"),
    ),
}

# Composite key of a stored document.
DOCUMENT_KEY_COLUMNS = ("doc_index", "doc_type", "doc_id")

DELIVERY_SCHEMA = "seq bigint, arrival_time timestamp_ntz, msg_partition bigint, msg_offset bigint, msg_key string, msg_value string"
RAW_MESSAGE_SCHEMA = f"{DELIVERY_SCHEMA}, feed string"
COMMIT_SCHEMA = (
    "commit_id bigint, committed_at timestamp_ntz, consumer_group string, feed string, "
    "msg_partition bigint, next_offset bigint"
)
STORED_DOCUMENT_SCHEMA = "doc_index string, doc_type string, doc_id string, doc_version bigint, indexed_at timestamp_ntz, document string"
# Lineage column for each index. It identifies a document's source message or window in a store with random IDs.
SOURCE_COLUMNS = {
    TRANSACTIONS_INDEX: "window_epoch",
    BLOCKS_INDEX: "block_seq",
    RATES_INDEX: "rate_seq",
}
SOURCED_DOCUMENT_SCHEMA = (
    "doc_index string, doc_type string, doc_id string, indexed_at timestamp_ntz, document string, "
    "window_epoch bigint, block_seq bigint, rate_seq bigint"
)
INDEX_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, doc_index string, doc_type string, doc_id string, "
    "document string, params string"
)
REJECTED_REQUEST_SCHEMA = f"{INDEX_REQUEST_SCHEMA}, reason string"
