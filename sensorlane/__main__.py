"""Command-line entry point."""

from sensorlane.cli import main

if __name__ == "__main__":
    main()
