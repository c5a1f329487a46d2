"""Entry point for running a job with `python -m airtime`."""

from airtime.cli import main

if __name__ == "__main__":
    main()
