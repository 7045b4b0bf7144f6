from cohortlake.cli import main

raise SystemExit(main())
