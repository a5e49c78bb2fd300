"""Run a job from the command line: ``python -m mealclock --help``."""

from mealclock.cli import main

if __name__ == "__main__":
    main()
