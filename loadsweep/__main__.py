from loadsweep.cli import main

main()
