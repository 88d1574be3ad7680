import sys

from recfeed.cli import main

sys.exit(main())
