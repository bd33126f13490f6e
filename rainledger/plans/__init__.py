"""End-to-end jobs that read, write and validate warehouse tables in a fixed order."""
