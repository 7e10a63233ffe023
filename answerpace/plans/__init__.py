"""End-to-end pipelines for the fastest-responder report, using catalog tables, SQL or raw dumps."""
