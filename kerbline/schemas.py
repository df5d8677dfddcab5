"""Explicit schemas for the raw feeds and logs. Schemas are never inferred, so a new field cannot break a job."""

VACANT = "VACANT"
OCCUPIED = "OCCUPIED"

EVENT_FIELDS = ("spaceid", "occupancystate", "eventtime")
RAW_EVENT_SCHEMA = ", ".join(f"{field} STRING" for field in EVENT_FIELDS)

# Coordinates are read as strings because the inventory feed sends them both quoted and unquoted.
RAW_INVENTORY_SCHEMA = "spaceid STRING, blockface STRING, latlng STRUCT<latitude: STRING, longitude: STRING>"

SENSOR_EVENTS_SCHEMA = f"{RAW_EVENT_SCHEMA}, landed_at TIMESTAMP"
FEED_POLLS_SCHEMA = "poll_id BIGINT, polled_at TIMESTAMP, http_status INT, body STRING"
GAZETTEER_SCHEMA = "address STRING, lat DOUBLE, lon DOUBLE, priority INT"
ADDRESS_REQUESTS_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, address STRING, status STRING, max_results INT, radius_meters INT"
STREET_REQUESTS_SCHEMA = "search_id BIGINT, requested_at TIMESTAMP, street_name STRING, status STRING, max_results INT"
CHAT_REPLIES_SCHEMA = "reply_id BIGINT, replied_at TIMESTAMP, request_id BIGINT, question STRING, tool STRING, text STRING"
