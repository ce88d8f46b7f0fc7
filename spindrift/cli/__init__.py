"""Command-line interface: python -m spindrift COMMAND [OPTIONS]."""
