import sys

from coinassay.cli import main

sys.exit(main())
