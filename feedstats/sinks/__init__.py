"""Tables and document stores that jobs write to."""
