import sys

from fleetfit.cli import main

sys.exit(main())
