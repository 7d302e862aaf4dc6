"""Type casting, validation and loading of full CSV exports."""
