import sys

from govlake.cli import main

sys.exit(main())
