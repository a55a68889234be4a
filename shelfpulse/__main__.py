import sys

from shelfpulse.cli import main

sys.exit(main())
