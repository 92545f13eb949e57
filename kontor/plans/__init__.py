"""Change-set jobs: tables and the request log in, rewritten tables and
appended rows out, plus ingest, exports, the read-model refresh and the
log replay."""
