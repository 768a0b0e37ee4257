import sys

from careerlake.cli import main

sys.exit(main())
