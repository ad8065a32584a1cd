"""Writers for the star tables and report outputs."""
