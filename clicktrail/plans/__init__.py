"""Named jobs over a tables folder and multi-output reports."""
